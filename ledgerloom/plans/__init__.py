"""Batch load jobs.

Each module defines a job with a caller-supplied source and target, followed by replay functions.
These take `(spark, export)`, run the job on an export, write to new tables in the cluster's
shared directory, and return the stored data.
"""
