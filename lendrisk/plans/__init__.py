"""Batch jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries that the tests compare with the matching module's results.
"""
