"""Predefined queries: functions that take ``(spark, data_dir)`` and run an operator or job on a directory of tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written data.
Each ``*_sql`` module provides independent DuckDB reference queries for testing the corresponding module.
"""
