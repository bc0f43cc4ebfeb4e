"""Runnable jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. A job that writes output also takes
``output_dir``, which defaults to a new directory in shared storage, and builds its result by reading that output back.

A job module's companion ``*_sql`` module holds DuckDB reference queries that give the tests their expected results.
"""
