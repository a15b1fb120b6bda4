"""Batch jobs, grouped by domain.

Each module has two layers. Transformations are composable functions that take and return
DataFrames. Jobs take ``(spark, data_dir)``, read the source tables from that directory, apply the
transformations with default parameters, and write the result if the job maintains an output table.
"""
