"""Publishing the validated datasets as catalog tables for SQL users."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.session import run_concurrently
from ordermill.sources.catalog import (
    create_database,
    register_external_table,
    table_name,
)
from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import Storage, require_disjoint_paths
from ordermill.sources.zones import ValidatedZone

log = logging.getLogger(__name__)

# Maps each published table to its revenue column.
_REVENUE_COLUMNS = {
    "orders": "revenue",
    "customer_summary": "total_revenue",
    "category_summary": "total_revenue",
}


def publish_curated(
    spark: SparkSession, validated_path: str, curated_path: str, database: str
) -> dict[str, int]:
    """Copy each validated dataset, unpartitioned, to the curated zone and register it as an external table.

    Returns the row count of each table. Publishing is idempotent.
    """
    require_disjoint_paths(spark, validated_path, curated_path)
    # Open all inputs before overwriting anything, so a missing input leaves the existing tables intact.
    inputs = {
        table: dataset.read()
        for table, dataset in ValidatedZone(spark, validated_path).datasets().items()
    }
    create_database(spark, database)

    def publish_table(table: str) -> int:
        curated = Dataset(spark, f"{curated_path}/{table}", inputs[table].schema)
        row_count = curated.replace(inputs[table])
        register_external_table(curated, database, table)
        log.info("published %s.%s with %d rows", database, table, row_count)
        return row_count

    row_counts = dict(
        zip(
            inputs,
            run_concurrently(
                spark, [partial(publish_table, table) for table in inputs]
            ),
        )
    )
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "this catalog ends with the session; later ones get the tables by reopening %s",
            curated_path,
        )
    return row_counts


def reopen_curated(spark: SparkSession, curated_path: str, database: str) -> None:
    """Re-register published tables in the catalog from their existing files.

    This is idempotent and writes no data. If any table is missing or partially written, none is registered.
    """
    paths = {table: f"{curated_path}/{table}" for table in _REVENUE_COLUMNS}
    storage = Storage(spark, curated_path)
    for table, path in paths.items():
        if not storage.exists(f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"{table} has not been published to {curated_path}")
    schemas = run_concurrently(
        spark,
        [lambda path=path: spark.read.parquet(path).schema for path in paths.values()],
    )
    create_database(spark, database)
    for (table, path), schema in zip(paths.items(), schemas):
        register_external_table(Dataset(spark, path, schema), database, table)


def measure_published(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, month count and revenue of each catalog table. The three revenue totals should match."""
    return union_by_name(
        *(
            spark.table(table_name(database, table)).agg(
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct("order_month").alias("month_count"),
                sum_or_zero(revenue_column).alias("total_revenue"),
            )
            for table, revenue_column in _REVENUE_COLUMNS.items()
        )
    )


def measure_published_months(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and revenue per table and month, querying the tables by name with Spark SQL."""
    queries = (
        f"""SELECT '{table}' AS table_name, order_month, count(*) AS row_count, sum({revenue_column}) AS total_revenue
            FROM {table_name(database, table)} GROUP BY order_month"""
        for table, revenue_column in _REVENUE_COLUMNS.items()
    )
    return spark.sql(" UNION ALL ".join(queries))
