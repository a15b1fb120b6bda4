"""Output sinks: report tables in a directory or database, and keyed stores for streaming jobs."""
