"""Predefined queries that take ``(spark, data_dir)`` and read a directory of input tables.

A query that wraps a job runs it in a scratch directory and returns the published output.
The ``*_SQL`` constants are the DuckDB equivalents; tests assert that the results match.
"""
