"""Entry points: each job takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.  Jobs
that write tables put them under ``out_dir`` when given, else in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""
