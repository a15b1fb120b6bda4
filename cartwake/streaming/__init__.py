"""The Structured Streaming jobs.

Each job is a class that runs on live streams. Its companion function takes ``(spark, data_dir)``,
replays the archived log through the same job and returns the final result.
"""
