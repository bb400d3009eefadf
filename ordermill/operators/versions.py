"""Deduplication and version history for orders that were delivered more than once.

The latest version is selected with an aggregate rather than a window. Partial aggregation keeps one row
per id in each task, so a heavily skewed placeholder id shuffles only one row per task.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    left,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import alias_columns, union_by_name
from ordermill.functions.text import column_named, get_true_condition_names
from ordermill.operators.cleaning import enrich_orders, filter_valid_rows
from ordermill.operators.joins import fits_broadcast, has_hot_key, lookup_join
from ordermill.operators.ordering import with_row_numbers
from ordermill.schema import ORDER_COLUMNS, RAW_COLUMNS
from ordermill.sources.scratch import materialize_with_metrics

_NON_KEY_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_id")
# Each task sorts all the versions it compares; this many rows take about 50 MB.
_VERSIONS_PER_TASK = 200_000


def version(prefix: str = "") -> Column:
    """Build a sort key that orders versions by ingestion time, breaking ties by source file and content."""
    return struct(
        *(prefix + name for name in ("_ingested_at", "_source_file", *_NON_KEY_COLUMNS))
    )


def get_latest_versions(raw: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per order id, with ``delivery_count`` and ``aggregates`` computed over all its rows."""
    latest = (
        raw.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(version()).alias("latest"),
            count("*").alias("delivery_count"),
            *alias_columns(aggregates),
        )
    )
    return latest.select("*", "latest.*").select(
        *RAW_COLUMNS, "delivery_count", *aggregates
    )


def get_newer_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest version of each order in ``batch`` that is newer than any version in ``stored``.

    ``replaced`` is the stored row that a version supersedes, or null for a new order. If the stored files
    are sorted by id, data skipping limits the scan to data that overlaps the batch's id ranges.

    Incoming and stored rows are compared in a single shuffle, which leaves the result range-partitioned by id.
    """
    materialized_batch, metrics = materialize_with_metrics(
        batch.filter(col("order_id").isNotNull()).select(*RAW_COLUMNS),
        row_count=count("*"),
        has_few_ids=fits_broadcast(batch.select("order_id")),
    )
    incoming = _deduplicate_hot_ids(materialized_batch)
    existing = stored.filter(build_range_filter(materialized_batch, "order_id"))
    if metrics["has_few_ids"]:
        # Duplicate join keys do not affect a semi join, so skip the shuffle needed to deduplicate them.
        existing = lookup_join(
            existing, incoming.select("order_id"), ["order_id"], "left_semi"
        )
        expected_rows = 2 * metrics["row_count"]
    else:
        expected_rows = metrics["row_count"] + existing.count()
    num_partitions = max(math.ceil(expected_rows / _VERSIONS_PER_TASK), 1)
    combined = union_by_name(
        incoming, existing.withColumn("_is_stored", lit(True))
    ).repartitionByRange(num_partitions, "order_id")
    replaced = max_by(struct(*stored.columns), when(col("_is_stored"), version()))
    is_newer = col("replaced").isNull() | (version() > version("replaced."))
    return (
        get_latest_versions(combined, replaced=replaced)
        .drop("delivery_count")
        .filter(is_newer)
    )


def _deduplicate_hot_ids(raw: DataFrame) -> DataFrame:
    """Keep only the latest row for ids that are too frequent for one task. Other rows are unchanged."""
    is_hot_key = has_hot_key(raw, ["order_id"])
    return raw.filter(~is_hot_key).unionByName(
        get_latest_versions(raw.filter(is_hot_key)).drop("delivery_count")
    )


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a range predicate that covers every string in ``column`` and can be pushed down for data skipping.

    Values are grouped by progressively shorter prefixes until at most ``max_ranges`` groups remain.
    """
    value = column_named(column)
    for suffix_length in (4, 5, 6, 8, 12, 2**31 - 1):
        prefix_bounds = df.groupBy(left(value, length(value) - suffix_length)).agg(
            F.min(value), F.max(value)
        )
        ranges = prefix_bounds.take(max_ranges + 1)
        if len(ranges) <= max_ranges:
            break
    return reduce(
        or_, (value.between(low, high) for _, low, high in ranges), lit(False)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their row counts in ``_occurrences``."""
    value = column_named(column)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(value)
        .agg(count("*").alias("_occurrences"))
    )
    return value_counts.filter(col("_occurrences") > 1)


def _filter_to_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Keep rows with a duplicated order id. Ids are counted first, so only those few rows are shuffled in full."""
    return lookup_join(
        raw,
        find_duplicate_values(raw, "order_id").select("order_id"),
        ["order_id"],
        "left_semi",
    )


def find_duplicate_orders(raw: DataFrame) -> DataFrame:
    """Find order ids that violate the primary key. A ``version_count`` of 1 indicates exact duplicates."""
    duplicates = _filter_to_duplicate_ids(raw)
    return duplicates.groupBy("order_id").agg(
        count("*").alias("row_count"),
        count_distinct(struct(*_NON_KEY_COLUMNS)).alias("version_count"),
        count_distinct("_source_file").alias("file_count"),
        F.min("_ingested_at").alias("first_seen"),
        F.max("_ingested_at").alias("last_seen"),
    )


def find_corrections(raw: DataFrame) -> DataFrame:
    """Build an audit trail of order versions that differ from the previous version, listing the changed columns."""
    versions = (
        _filter_to_duplicate_ids(raw)
        .select("order_id", version().alias("after"))
        .distinct()
    )
    numbered = with_row_numbers(
        versions, ["after"], "version_no", group_by=["order_id"]
    )
    previous = numbered.select(
        "order_id",
        (col("version_no") + 1).alias("version_no"),
        col("after").alias("before"),
    )
    before, after = col("before"), col("after")
    changed_columns = get_true_condition_names(
        {name: ~after[name].eqNullSafe(before[name]) for name in _NON_KEY_COLUMNS}
    )
    version_diffs = numbered.join(previous, ["order_id", "version_no"]).select(
        "order_id",
        "version_no",
        changed_columns.alias("changed_columns"),
        before["_source_file"].alias("previous_file"),
        after["_source_file"].alias("_source_file"),
        after["_ingested_at"].alias("_ingested_at"),
    )
    return version_diffs.filter(size("changed_columns") > 0)


def compute_revenue_overstatement(raw: DataFrame) -> DataFrame:
    """Split each month's reported revenue into revenue from latest versions and surplus from duplicates.

    Rows are counted per amount and the counts are subtracted. Subtracting two large sums instead would
    lose a small surplus to floating-point error.
    """
    valid_orders = filter_valid_rows(raw)

    def with_weights(df: DataFrame, reported: int, current: int) -> DataFrame:
        weights = alias_columns({"reported": reported, "current": current})
        return enrich_orders(df).select("order_month", "revenue", *weights)

    per_amount = (
        with_weights(valid_orders, reported=1, current=0)
        .unionByName(
            with_weights(get_latest_versions(valid_orders), reported=0, current=1)
        )
        .groupBy("order_month", "revenue")
        .agg(F.sum("reported").alias("reported"), F.sum("current").alias("current"))
        .withColumn("surplus", col("reported") - col("current"))
    )
    return per_amount.groupBy("order_month").agg(
        *(
            sum_or_zero(when(col(kind) > 0, col(kind) * col("revenue"))).alias(
                f"{kind}_revenue"
            )
            for kind in ("reported", "current", "surplus")
        ),
        F.sum("surplus").alias("surplus_rows"),
    )
