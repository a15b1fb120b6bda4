"""Log ingestion, incremental table updates and data quality audits."""
