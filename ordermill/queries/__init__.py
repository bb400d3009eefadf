"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the directory path, and returns a DataFrame. Queries that run a job write
its output to a scratch directory and read it back. Where a query can be expressed in SQL, the equivalent
DuckDB statement follows it as ``<NAME>_SQL``, and the tests compare the two results.
"""
