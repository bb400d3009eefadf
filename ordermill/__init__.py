"""Ordermill turns raw retail orders into validated, queryable tables with PySpark."""

__version__ = "0.1.0"
