"""Predefined queries over a directory of raw Parquet tables or the root of a completed refresh.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write a table also
accept ``root``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
