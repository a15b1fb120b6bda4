"""Machine learning jobs for scoring, prediction and clustering.

A job saves its model in its ``destination`` folder. When ground truth is available, it also writes
evaluation metrics on held-out data to a table in that folder and logs them.
"""
