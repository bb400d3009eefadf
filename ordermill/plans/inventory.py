"""Inventory reports for the raw zone, computed from its data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    substr,
    when,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import parent_folder
from ordermill.sources.storage import Storage
from ordermill.sources.zones import RawZone


def build_raw_inventory(spark: SparkSession, raw_path: str) -> DataFrame:
    """Report total quantity and counts of rows, source files, loads and data files for each order date."""
    raw = RawZone(spark, raw_path).read().withColumn("data_file", input_file_name())
    # Pre-aggregate by file and load so that the three distinct counts do not each process every row.
    partial_counts = raw.groupBy(
        "order_date", "_source_file", "_ingested_at", "data_file"
    ).agg(count("*").alias("rows"), F.sum("quantity").alias("quantity"))
    return partial_counts.groupBy("order_date").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero("quantity").alias("total_quantity"),
        count_distinct("_source_file").alias("source_count"),
        count_distinct("_ingested_at").alias("load_count"),
        count_distinct("data_file").alias("data_files"),
    )


def build_source_inventory(
    spark: SparkSession, raw_path: str, landing_path: str
) -> DataFrame:
    """Report each source file's totals and path relative to ``landing_path``, for a zone loaded with feed folders."""
    landing_prefix = (
        Storage(spark, landing_path).qualified(landing_path).rstrip("/") + "/"
    )
    file_stats = (
        RawZone(spark, raw_path)
        .read()
        .groupBy("_source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            sum_or_zero("quantity").alias("total_quantity"),
        )
    )
    path = col("_source_file")
    relative_path = when(
        path.startswith(landing_prefix), substr(path, lit(len(landing_prefix) + 1))
    ).otherwise(path)
    return file_stats.select(
        relative_path.alias("source_path"),
        parent_folder(relative_path).alias("feed_folder"),
        *file_stats.columns[1:],
    )
