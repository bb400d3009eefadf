"""Stateful streaming deduplication and exact distinct counts over the full history of a stream.

``dropDuplicates`` shuffles every duplicate to the task that owns its key, whereas an aggregation
combines duplicates map-side first. These streams therefore track the first and latest batch
timestamp per key; in update mode, a key whose two timestamps are equal is new in the current batch.
Arbitrarily late data is accepted, so there is no watermark and state grows with the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    when,
)

from ordermill.functions.rows import union_by_name
from ordermill.operators.cleaning import prepare_orders
from ordermill.operators.summaries import CATEGORY_MONTH_KEYS
from ordermill.schema import CATEGORY_SUMMARY_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from ordermill.sources.datasets import Dataset
from ordermill.sources.snapshots import SnapshotTable
from ordermill.streaming.runner import ROCKSDB_STATE_STORE_CONF, StreamConfig


class DistinctOrders:
    """Deduplicates order rows across all source files and micro-batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = Dataset(spark, path, ORDER_SCHEMA)

    def follow(self, raw_df: DataFrame, config: StreamConfig) -> None:
        """Append previously unseen rows from a stream of raw orders."""
        flagged_df = _with_batch_time(raw_df).groupBy(*ORDER_COLUMNS).agg(_is_new())
        config.append_to(
            self._rows, flagged_df.filter("is_new"), "update", ROCKSDB_STATE_STORE_CONF
        )

    def read(self) -> DataFrame:
        """Return all deduplicated rows written so far, without audit columns."""
        return self._rows.read_or_empty()


class LiveCategorySummary:
    """The monthly category summary, with exact order counts, at a cost that follows the batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._summary = SnapshotTable(spark, path, CATEGORY_SUMMARY_SCHEMA)

    def follow(self, raw_df: DataFrame, config: StreamConfig) -> None:
        """Update the summary after each micro-batch of raw orders."""
        # One aggregation holds state for each order, to count it once, and for monthly running totals under a null id.
        orders_df = _with_batch_time(prepare_orders(raw_df)).withColumn(
            "order_id", explode(array("order_id", lit(None)))
        )
        updates_df = orders_df.groupBy(*CATEGORY_MONTH_KEYS, "order_id").agg(
            _is_new(),
            F.sum("revenue").alias("revenue"),
            avg("unit_price").alias("unit_price"),
        )
        config.publish_to(
            self._summary,
            updates_df,
            lambda batch_df, _: self._updated(batch_df),
            "update",
            ROCKSDB_STATE_STORE_CONF,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed micro-batch."""
        return self._summary.read()

    def _updated(self, updates_df: DataFrame) -> DataFrame:
        is_total = col("order_id").isNull()
        changes_df = updates_df.select(
            *CATEGORY_MONTH_KEYS,
            when(is_total, col("revenue")).alias("new_revenue"),
            when(is_total, col("unit_price")).alias("new_price"),
            (col("is_new") & ~is_total).cast("long").alias("order_count"),
        )
        return (
            union_by_name(changes_df, self.read())
            .groupBy(*CATEGORY_MONTH_KEYS)
            .agg(
                coalesce(F.max("new_revenue"), F.max("total_revenue")).alias(
                    "total_revenue"
                ),
                F.sum("order_count").alias("order_count"),
                coalesce(F.max("new_price"), F.max("avg_unit_price")).alias(
                    "avg_unit_price"
                ),
            )
        )


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp. Spark fixes it per batch and checkpoints it with the offsets, so replays reuse it."""
    return stream_df.withColumn("batch_time", current_timestamp())


def _is_new() -> Column:
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")
