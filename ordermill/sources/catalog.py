"""Spark SQL catalog helpers for databases, external Parquet tables and temporary views."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.text import quote_name
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.storage import Storage


def table_name(database: str, table: str) -> str:
    """Return the qualified table name, quoted for safe use in SQL."""
    return f"{quote_name(database)}.{quote_name(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at ``location`` or in the session's warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})


def register_external_table(dataset: Dataset, database: str, table: str) -> None:
    """Create or replace the external table ``database.table`` over the dataset. Dropping it keeps the files."""
    spark = dataset.spark
    qualified_name = table_name(database, table)
    partition_columns = ", ".join(map(quote_name, dataset.partition_by))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    )
    # Qualify the path, since the catalog would resolve a relative location against the database directory.
    location = Storage(spark, dataset.path).qualified(dataset.path)
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({dataset.schema.toDDL()}) USING parquet {partition_clause} LOCATION :location",
        args={"location": location},
    )
    if partition_columns:
        spark.catalog.recoverPartitions(qualified_name)


@contextmanager
def temporary_view(rows: DataFrame, label: str) -> Iterator[str]:
    """Register ``rows`` as a temporary view and yield its unique name.

    The view is dropped on exit, but DataFrames created from it remain valid.
    """
    view_name = _unique_name(label)
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


@contextmanager
def scratch_database(spark: SparkSession, name: str | None = None) -> Iterator[str]:
    """Create a temporary database and yield its name. It is dropped on exit; external table files are kept."""
    database = name or _unique_name("ordermill")
    if spark.catalog.databaseExists(quote_name(database)):
        raise ValueError(f"the database {database} exists already")
    create_database(spark, database, create_scratch_folder(spark, "database"))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {quote_name(database)} CASCADE")


def _unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex}"
