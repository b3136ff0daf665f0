"""Batch jobs and reports over a directory of tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new directory in the shared scratch space.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
