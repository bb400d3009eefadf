"""Build, incrementally refresh and reconcile the validated zone."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, least, lit, substring

from ordermill.functions.dates import parse_month
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.functions.text import is_in_null_safe
from ordermill.operators.cleaning import (
    add_calendar,
    cast_orders,
    is_clean,
    prepare_orders,
)
from ordermill.operators.summaries import (
    category_summary,
    summarize_stored_orders_by_customer,
)
from ordermill.schema import ORDER_COLUMNS
from ordermill.session import (
    SMALL_PARTITION_SETTINGS,
    get_small_file_settings,
    temporary_defaults,
    run_concurrently,
)
from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import require_disjoint_paths
from ordermill.sources.zones import RawZone, ValidatedZone

log = logging.getLogger(__name__)

_TINY_FILE_BYTES = 64 * 1024


@dataclass(frozen=True)
class TransformCounts:
    """Row counts before and after cleaning, so that rows are not dropped silently."""

    rows_in: int
    rows_out: int


def transform_raw(
    spark: SparkSession, raw_path: str, validated_path: str
) -> TransformCounts:
    """Overwrite the validated zone with the raw zone's cleaned, enriched orders and their summaries.

    Raw rows are read, counted and cleaned in one pass; the summaries read only the stored columns they need.
    """
    require_disjoint_paths(spark, raw_path, validated_path)
    raw = RawZone(spark, raw_path).read_as_found().select(*ORDER_COLUMNS)
    if _has_tiny_files(spark, raw_path):
        # Rebalance here, not in the write: only a count observed after the last shuffle is exact under task retries.
        month = substring(col("order_date").cast("string"), 1, len("yyyy-MM"))
        raw = raw.withColumn("_month", month).hint("rebalance", "_month")
    zone = ValidatedZone(spark, validated_path, gather_months=False)
    observation = Observation()
    with temporary_defaults(spark, SMALL_PARTITION_SETTINGS):
        rows_out = zone.orders.replace(
            prepare_orders(raw.observe(observation, count("*").alias("rows")))
        )
    counts = TransformCounts(observation.get["rows"], rows_out)
    rebuild_summaries(spark, validated_path)
    log.info(
        "kept %d of %d rows in %s", counts.rows_out, counts.rows_in, validated_path
    )
    return counts


def rebuild_summaries(spark: SparkSession, validated_path: str) -> None:
    """Rebuild the customer and category summaries from the orders currently in the validated zone."""
    zone = ValidatedZone(spark, validated_path)
    _summarize(zone, zone.orders.read(), Dataset.replace)


def refresh_months(
    delivery: DataFrame, validated_path: str, delivery_id: str
) -> list[str | None]:
    """Append a delivery's clean rows to the validated zone and rebuild only the affected months' summaries.

    The append is idempotent per ``delivery_id``, so retries are safe. Returns the
    affected months, with ``None`` for rows that have no valid date.
    """
    zone = ValidatedZone(delivery.sparkSession, validated_path)
    orders = prepare_orders(delivery)
    months = [
        row.order_month for row in orders.select("order_month").distinct().collect()
    ]
    rows_added = zone.orders.append(orders, change_id=delivery_id)
    _summarize(
        zone,
        zone.orders.read().filter(is_in_null_safe(col("order_month"), months)),
        Dataset.replace_partitions,
    )
    log.info(
        "added %d rows to %s and refreshed %d months",
        rows_added,
        validated_path,
        len(months),
    )
    return months


def rebuild_months(
    spark: SparkSession,
    raw_path: str,
    validated_path: str,
    months: Collection[str | None],
) -> None:
    """Rebuild the given months of the validated zone from the raw zone, clearing any that are now empty."""
    raw = RawZone(spark, raw_path).read_folders(
        is_in_null_safe(parse_month(col("order_date")), months)
    )
    zone = ValidatedZone(
        spark, validated_path, gather_months=_has_tiny_files(spark, raw_path)
    )
    month_filter = is_in_null_safe(col("order_month"), months)

    def replace_months(dataset: Dataset, df: DataFrame) -> int:
        with dataset.retiring_unwritten(month_filter):
            return dataset.replace_partitions(df)

    with temporary_defaults(spark, SMALL_PARTITION_SETTINGS):
        replace_months(zone.orders, prepare_orders(raw))
    _summarize(zone, zone.orders.read_or_empty().filter(month_filter), replace_months)


def _has_tiny_files(spark: SparkSession, raw_path: str) -> bool:
    """Return whether the raw files are small enough on average to justify shuffling orders by month.

    Without a shuffle, each date's file is written whole into a single file in its month partition.
    """
    with temporary_defaults(spark, get_small_file_settings(spark)):
        mean_bytes = RawZone(spark, raw_path).data_files().agg(avg("length")).first()[0]
    return mean_bytes is not None and mean_bytes < _TINY_FILE_BYTES


def _summarize(
    zone: ValidatedZone, orders: DataFrame, write: Callable[[Dataset, DataFrame], int]
) -> None:
    with temporary_defaults(orders.sparkSession, SMALL_PARTITION_SETTINGS):
        run_concurrently(
            orders.sparkSession,
            [
                lambda: write(
                    zone.customer_summary, summarize_stored_orders_by_customer(orders)
                ),
                lambda: write(zone.category_summary, category_summary(orders)),
            ],
        )


def reconcile(
    spark: SparkSession, raw_path: str, validated_path: str, tolerance: float = 1e-9
) -> DataFrame:
    """Check per month that raw rows equal stored plus dropped rows, and that revenue matches across datasets."""
    raw = add_calendar(cast_orders(RawZone(spark, raw_path).read_as_found()))
    zone = ValidatedZone(spark, validated_path)
    month = col("order_month")
    one = lit(1)
    total_revenue = col("total_revenue")
    metrics = union_by_name(
        raw.select(
            month,
            one.alias("raw_rows"),
            (~is_clean()).cast("int").alias("dropped_rows"),
        ),
        zone.orders.read().select(
            month, one.alias("order_rows"), col("revenue").alias("order_revenue")
        ),
        zone.customer_summary.read().select(
            month, total_revenue.alias("customer_revenue")
        ),
        zone.category_summary.read().select(
            month, total_revenue.alias("category_revenue")
        ),
    )
    monthly_totals = metrics.groupBy(month).agg(
        *(sum_or_zero(name).alias(name) for name in metrics.columns[1:])
    )
    revenue_columns = ("order_revenue", "customer_revenue", "category_revenue")
    row_counts_match = col("raw_rows") == col("dropped_rows") + col("order_rows")
    revenues_match = least(*revenue_columns) >= greatest(*revenue_columns) * (
        1 - tolerance
    )
    return monthly_totals.withColumn("balanced", row_counts_match & revenues_match)
