"""Monitor loads over time using the raw zone's audit columns.

Rows are pre-aggregated by day, so window sizes scale with the number of days rather than the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofweek,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from ordermill.functions.dates import parse_day, utc_day
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import parent_folder
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import percentile_value
from ordermill.schema import BIGINT, ORDER_COLUMNS, struct_of
from ordermill.sources.scratch import materialize

FINGERPRINT_SCHEMA = struct_of(
    row_count=BIGINT, sum_0=DecimalType(29), sum_1=DecimalType(29)
)


def feed_folder() -> Column:
    """Return the parent folder of a row's source file, which identifies its feed."""
    return parent_folder(col("_source_file")).alias("feed_folder")


def compare_files(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each incoming file as 'new', 'resent', 'rewritten' (same name, different content) or 'renamed'.

    Appends deduplicate by file name, so they would skip a rewritten file and load a renamed one twice.
    Content is compared by row count and two sums of row hashes, independent of row order.
    """
    return compare_fingerprints(
        compute_fingerprints(incoming), compute_fingerprints(existing)
    )


def compute_fingerprints(raw: DataFrame, *keys: str) -> DataFrame:
    """Compute ``FINGERPRINT_SCHEMA`` per source file and ``keys``. Partial fingerprints sum to the file's own."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    fields = [*ORDER_COLUMNS, *(col(name).isNull() for name in ORDER_COLUMNS)]
    checksums = (
        F.sum(xxhash64(lit(seed), *fields).cast("decimal(19)")).alias(f"sum_{seed}")
        for seed in range(2)
    )
    return raw.groupBy("_source_file", *keys).agg(
        count("*").alias("row_count"), *checksums
    )


def compare_fingerprints(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify files as in ``compare_files``, given the ``compute_fingerprints`` output for each side."""
    incoming_files = _aggregate_file_fingerprints(incoming)
    existing_files = materialize(_aggregate_file_fingerprints(existing))
    joined_by_name = incoming_files.join(
        existing_files.withColumnRenamed("content", "namesake"), "_source_file", "left"
    )
    known_fingerprints = (
        existing_files.select("content").distinct().withColumn("is_known", lit(True))
    )
    status = (
        when(col("content") == col("namesake"), "resent")
        .when(col("namesake").isNotNull(), "rewritten")
        .when(col("is_known"), "renamed")
        .otherwise("new")
    )
    compared = lookup_join(joined_by_name, known_fingerprints, ["content"], "left")
    return compared.select(
        "_source_file", "content.row_count", status.alias("file_status")
    )


def _aggregate_file_fingerprints(partial_fingerprints: DataFrame) -> DataFrame:
    fingerprint = struct(
        *(F.sum(name).alias(name) for name in FINGERPRINT_SCHEMA.names)
    )
    return partial_fingerprints.groupBy("_source_file").agg(
        fingerprint.alias("content")
    )


def compute_arrival_lags(raw: DataFrame, timely_days: int = 1) -> DataFrame:
    """Summarize the lag in days between order date and ingestion date for each feed."""
    lag, frequency = col("lag"), col("count")
    lag_days = datediff(utc_day(col("_ingested_at")), parse_day(col("order_date")))
    histogram = raw.groupBy(feed_folder(), lag_days.alias("lag")).count()

    feed_window = Window.partitionBy("feed_folder")
    non_early_count = F.sum(when(lag >= 0, frequency))
    cumulative = histogram.withColumns(
        {
            "so_far": non_early_count.over(feed_window.orderBy(lag)),
            "total": non_early_count.over(feed_window),
        }
    )
    lag_buckets = {
        "undated_rows": lag.isNull(),
        "early_rows": lag < 0,
        "timely_rows": lag.between(0, timely_days),
        "late_rows": lag > timely_days,
    }
    return cumulative.groupBy("feed_folder").agg(
        F.sum(frequency).alias("row_count"),
        *(
            sum_or_zero(when(in_bucket, frequency)).alias(name)
            for name, in_bucket in lag_buckets.items()
        ),
        percentile_value(lag, col("so_far"), col("total"), 99).alias("p99_lag_days"),
        F.max(when(lag >= 0, lag)).alias("max_lag_days"),
    )


def detect_load_anomalies(
    raw: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare daily row counts with the same-weekday average of the previous ``weeks``, including days with no load."""
    day = col("load_day")
    row_count = col("row_count")
    expected_count = col("expected_rows")
    load_counts = materialize(
        raw.groupBy(utc_day(col("_ingested_at")).alias("load_day")).count()
    )
    date_spine = load_counts.agg(
        explode(sequence(F.min(day), F.max(day))).alias("load_day")
    )
    daily_counts = (
        load_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(day)
        .agg(sum_or_zero("count").alias("row_count"))
    )
    weekday_window = Window.partitionBy(dayofweek(day)).orderBy(day)
    baseline = (
        sum(
            F.lag(row_count, offset).over(weekday_window)
            for offset in range(1, weeks + 1)
        )
        / weeks
    )
    status = (
        when(row_count == 0, "missing")
        .when(expected_count.isNull(), "unknown")
        .when(row_count > expected_count * factor, "spike")
        .when(row_count < expected_count / factor, "dip")
        .otherwise("normal")
    )
    return daily_counts.withColumn("expected_rows", baseline).withColumn(
        "verdict", status
    )
