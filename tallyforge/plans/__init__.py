"""Batch jobs, grouped by domain.

A job takes DataFrames and, if it writes anything, an output directory. Each has a companion query
taking ``(spark, data_dir)`` that runs it on a directory of Parquet tables and writes to a scratch
directory. Each domain's ``sql`` module defines the equivalent DuckDB queries for the tests.
"""
