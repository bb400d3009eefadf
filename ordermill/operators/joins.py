"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import column_named
from ordermill.sources.scratch import materialize_with_metrics

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]

BROADCAST_LIMIT_SETTING = "spark.ordermill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Any key outside the 1,000 most frequent accounts for at most about 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.01
_BYTES_PER_FIELD = 16
# Estimated row size. A key is worth salting once the total size of its rows exceeds the broadcast limit.
_BYTES_PER_ROW = 200
_SALT_COLUMN = "_lookup_salt"
# Salted keys are hash-partitioned. With fewer partitions than this, collisions would overload a task.
_MIN_SALT_BUCKETS = 64


class Lookup:
    """A materialized lookup table with one row per join key and a size estimate for choosing the join strategy.

    ``row_count`` optionally names a column holding each key's row count on the left side, which avoids sampling
    for hot keys. ``aggregates`` are computed during materialization and stored in ``measures``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_count: str | None = None,
        **aggregates: Column,
    ):
        row_bytes = sum(_estimate_field_bytes(field) for field in table.schema)
        self.keys = tuple(keys)
        self.table, self.measures = materialize_with_metrics(
            table, _bytes=sum_or_zero(row_bytes), **aggregates
        )
        self._bytes = self.measures.pop("_bytes")
        self._row_count = row_count

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    @property
    def needs_shuffle(self) -> bool:
        """Whether the table is too large to broadcast and requires a shuffle join."""
        return self._bytes > _get_broadcast_limit(self.table)

    def keyed_by(self, keys: Sequence[str]) -> Lookup:
        """Return a lookup on the same table with different join keys, which must also be unique."""
        rekeyed = copy(self)
        rekeyed.keys = tuple(keys)
        return rekeyed

    def join_onto(
        self, df: DataFrame, how: JoinKind = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Run a null-safe join, broadcasting the table if it fits the limit and using ``shuffle_onto`` otherwise."""
        if self._bytes > _get_broadcast_limit(df):
            return self.shuffle_onto(df, how, keys_from)
        self._require_same_key_types(df)
        return null_safe_join(df, broadcast(self.table), self.keys, how)

    def shuffle_onto(
        self, df: DataFrame, how: JoinKind = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Run a null-safe sort-merge join, salting up to 1,000 hot keys to spread them across partitions.

        Hot key detection affects only partitioning, never the result. Keys are sampled from ``df``, or from
        ``keys_from`` if given: a cheaper DataFrame with the same keys, such as the input to an earlier join.
        """
        self._require_same_key_types(df)
        key_source = df if keys_from is None else keys_from
        hot_hashes = self._hot_hashes(
            key_source, at_least=_get_broadcast_limit(df) / _BYTES_PER_ROW
        )
        if not hot_hashes:
            return null_safe_join(df, self.table.hint("merge"), self.keys, how)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(
            self._key_hash.isin(hot_hashes), max(num_partitions, _MIN_SALT_BUCKETS)
        ).otherwise(1)
        # Salt by partition ID because, unlike a random number, it is stable across task retries.
        salted = self._with_salted_key(
            df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
        )
        if num_partitions < _MIN_SALT_BUCKETS:
            salted = salted.repartition(_MIN_SALT_BUCKETS, _SALT_COLUMN)
        replicas = self._with_salted_key(
            self.table.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
            )
        )
        return salted.join(
            replicas.drop(*self.keys).hint("merge"), _SALT_COLUMN, how
        ).drop(_SALT_COLUMN)

    def _with_salted_key(self, df: DataFrame) -> DataFrame:
        """Pack the join keys and salt into one struct, whose field comparisons are null-safe."""
        return df.withColumn(
            _SALT_COLUMN, struct(*map(column_named, self.keys), _SALT_COLUMN)
        )

    @property
    def _key_hash(self) -> Column:
        return xxhash64(*map(column_named, self.keys))

    def _hot_hashes(self, df: DataFrame, at_least: float) -> list[int]:
        """Return the hashes of the most frequent keys with an estimated row count of ``at_least`` or more."""
        if self._row_count:
            key_counts = self.table.select(self._key_hash, self._row_count)
        else:
            key_counts = _estimate_key_counts(df, self.keys)
        return _collect_hot_key_hashes(key_counts, at_least)

    def _require_same_key_types(self, df: DataFrame) -> None:
        """Reject mismatched join key types, since equal values would hash differently and get different salts."""
        for key in self.keys:
            actual_type, expected_type = (
                side.schema[key].dataType.simpleString() for side in (df, self.table)
            )
            if actual_type != expected_type:
                raise TypeError(
                    f"{key} is {actual_type} in the rows but {expected_type} in the lookup"
                )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which must have one row per key. See ``Lookup.join_onto``."""
    return Lookup(lookup_df, keys).join_onto(df, how)


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether the estimated size of ``df`` fits the broadcast limit."""
    return sum_or_zero(
        sum(_estimate_field_bytes(field) for field in df.schema)
    ) <= _get_broadcast_limit(df)


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag rows that have a matching key in ``other_df``. Keys must be unique in ``df``, so the join is not skewed."""
    other_keys = other_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    return null_safe_join(df, other_keys, keys, "left").fillna(False, [flag_column])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = [
        column_named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching hot keys, estimated from a sample. Never null, and consistent for equal keys."""
    hot_hashes = _collect_hot_key_hashes(
        _estimate_key_counts(df, keys),
        at_least=_get_broadcast_limit(df) / _BYTES_PER_ROW,
    )
    return xxhash64(*map(column_named, keys)).isin(hot_hashes)


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample = df.select(*map(column_named, keys)).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    return sample.groupBy(xxhash64(*map(column_named, keys))).agg(
        count("*") / _HOT_KEY_SAMPLE_FRACTION
    )


def _collect_hot_key_hashes(key_counts: DataFrame, at_least: float) -> list[int]:
    hot_keys = key_counts.toDF("key_hash", "rows").filter(col("rows") >= at_least)
    return [row.key_hash for row in hot_keys.orderBy(desc("rows")).take(_MAX_HOT_KEYS)]


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_field_bytes(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        payload_bytes = 2 * octet_length(value.cast("string"))
    elif isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("long") + _BYTES_PER_FIELD
