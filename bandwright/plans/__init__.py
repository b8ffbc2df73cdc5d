"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Each ``<name>_sql`` module holds the DuckDB reference queries that tests use as the expected results for ``<name>``.
"""
