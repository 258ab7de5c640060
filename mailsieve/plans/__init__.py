"""End-to-end jobs.

Every job has the signature ``job(spark, root, ...)`` where ``root`` is the folder
holding the tables as ``<name>.parquet``; it returns a DataFrame (for jobs that
write, the data read back from what was written). Reference SQL beside a job
states the same result for DuckDB over views named like the tables; it is used
by the tests as an independent oracle.
"""
