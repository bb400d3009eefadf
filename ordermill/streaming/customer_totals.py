"""Incremental customer totals over a stream of new and corrected orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, nanvl
from pyspark.sql.types import DecimalType

from ordermill.functions.rows import union_by_name
from ordermill.operators.cleaning import revenue, filter_valid_rows
from ordermill.plans.upsert import CurrentOrders
from ordermill.schema import BIGINT, INT, STRING, struct_of
from ordermill.sources.datasets import Dataset
from ordermill.sources.snapshots import SnapshotTable
from ordermill.streaming.runner import StreamConfig

# Each amount is split into a binary exponent, in steps of 24 bits, and a decimal mantissa. Mantissas are summed
# per exponent, so retracting an order leaves no rounding error, however large or small its amount.
_MAGNITUDE_BITS = 24
_LEAST_MAGNITUDE, _INFINITE_MAGNITUDE = -44, 43
_MANTISSA_TYPE = DecimalType(38, 17)

_GROUP_KEYS = ("customer_id", "magnitude")
_MEASURE_COLUMNS = ("order_count", "total_quantity", "digits")
_DELTA_SCHEMA = struct_of(
    customer_id=STRING,
    magnitude=INT,
    order_count=BIGINT,
    total_quantity=BIGINT,
    digits=_MANTISSA_TYPE,
)


class CustomerTotals:
    """Customer totals that count each order once, using its current version and only if that version is valid.

    Each micro-batch upserts its orders and appends deltas for the affected customers, without reading or
    writing other customers. Once the deltas have as many rows as the latest full snapshot, they are compacted
    into a new snapshot. This keeps reads cheap and the amortized cost of a batch proportional to its size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._orders = CurrentOrders(spark, f"{path}/orders")
        self._snapshots = SnapshotTable(spark, f"{path}/totals", _DELTA_SCHEMA)

    def follow(self, raw_df: DataFrame, config: StreamConfig) -> None:
        """Upsert each micro-batch of a raw order stream and update the totals."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            change_id = config.change_id(batch_id)
            changelog = self._changes()
            upserts_df, _ = self._orders.find_changes(batch_df, change_id)
            # Write the orders after the deltas: until they are stored, a replay finds the same upserts again.
            changelog.append(
                _sum_deltas(
                    _compute_deltas(upserts_df, 1),
                    _compute_deltas(upserts_df.select("replaced.*"), -1),
                ),
                change_id,
            )
            self._orders.store_changes(upserts_df, change_id)
            snapshot_df = self._snapshots.read()
            deltas_df = changelog.read()
            if deltas_df.count() >= max(snapshot_df.count(), 1):
                self._snapshots.publish(_sum_deltas(snapshot_df, deltas_df), batch_id)

        config.for_each_batch(
            raw_df,
            process_batch,
            lambda batch_id: self._orders.revisions.has_applied(
                config.change_id(batch_id)
            ),
        )

    def read(self) -> DataFrame:
        """Return order count, quantity and revenue for each customer with a currently valid order."""
        combined_df = union_by_name(
            self._snapshots.read(), self._changes().read_or_empty()
        )
        return (
            _sum_deltas(combined_df.repartition("customer_id"))
            .groupBy("customer_id")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("total_quantity").alias("total_quantity"),
                F.sum(
                    col("digits").cast("double") * _scale_factor(col("magnitude"))
                ).alias("total_revenue"),
            )
        )

    def current_orders(self) -> DataFrame:
        """Return the current version of every order seen so far, including invalid ones."""
        return self._orders.read()

    def _changes(self) -> Dataset:
        """Return the dataset of deltas since the latest snapshot."""
        version = self._snapshots.version()
        suffix = "start" if version is None else f"batch-{version}"
        return Dataset(
            self._snapshots.spark, f"{self._path}/changes/since-{suffix}", _DELTA_SCHEMA
        )


def _compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Compute each valid order version's contribution to its customer's totals. A ``sign`` of -1 retracts it."""
    exponent = greatest(log2(revenue()) / _MAGNITUDE_BITS, lit(_LEAST_MAGNITUDE))
    magnitude = floor(least(exponent, lit(_INFINITE_MAGNITUDE))).cast("int")
    return filter_valid_rows(versions_df).select(
        "customer_id",
        magnitude.alias("magnitude"),
        lit(sign).alias("order_count"),
        (sign * col("quantity")).alias("total_quantity"),
        (sign * nanvl(revenue() / _scale_factor(magnitude), lit(1.0)))
        .cast(_MANTISSA_TYPE)
        .alias("digits"),
    )


def _sum_deltas(*delta_dfs: DataFrame) -> DataFrame:
    totals_df = (
        union_by_name(*delta_dfs)
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
    )
    return totals_df.filter(" OR ".join(f"{name} != 0" for name in _MEASURE_COLUMNS))


def _scale_factor(magnitude: Column) -> Column:
    return F.pow(2.0, magnitude * _MAGNITUDE_BITS)
