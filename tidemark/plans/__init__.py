"""Runnable jobs ``job(spark, root)`` over the tables stored as ``<root>/<name>.parquet``,
each with reference SQL beside it where the result can be stated in SQL."""
