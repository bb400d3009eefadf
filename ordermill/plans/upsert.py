"""Upsert deliveries into a table that holds the latest version of each order."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ordermill.functions.dates import to_utc_month
from ordermill.operators.joins import Lookup, lookup_join
from ordermill.operators.versions import get_latest_versions, get_newer_versions
from ordermill.schema import INT, RAW_COLUMNS, RAW_SCHEMA, STRING, struct_of
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_SCHEMA = struct_of(
    RAW_SCHEMA,
    change_kind=STRING,
    changed_by=STRING,
    revision=INT,
    first_load_month=STRING,
)


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the orders inserted and updated by a merge."""

    inserted: int
    updated: int


class CurrentOrders:
    """A merge-on-read table of current orders, where merge cost scales with delivery size, not table size.

    A merge appends only changed rows, each with its order's next ``revision``, and reads filter out superseded
    revisions. ``purge`` removes those rows as a separate maintenance step. Files are sorted by order id, so
    looking up a delivery's orders skips nearly all files. An order stays in the partition of the month in which
    it was first loaded, even when its date is corrected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.revisions = Dataset(
            spark, path, _SCHEMA, ["first_load_month"], sort_by=["order_id"]
        )
        self._unshuffled = Dataset(
            spark,
            path,
            _SCHEMA,
            ["first_load_month"],
            cluster_by=(),
            sort_by=["order_id"],
        )

    def read(self) -> DataFrame:
        """Return the current row for each order, with the raw zone's columns."""
        return self._current().select(*RAW_COLUMNS)

    def read_changes(self, delivery_id: str) -> DataFrame:
        """Return all orders with a ``change_kind`` of 'inserted', 'updated' or 'kept' for the latest delivery."""
        change_kind = when(
            col("changed_by") == delivery_id, col("change_kind")
        ).otherwise("kept")
        return self._current().select(*RAW_COLUMNS, change_kind.alias("change_kind"))

    def load(self, raw: DataFrame, delivery_id: str = "initial") -> int:
        """Overwrite the table with the latest version of each order in ``raw`` and return the row count."""
        return self.revisions.replace(
            _with_change_metadata(
                get_latest_versions(raw), delivery_id, lit(None).cast(_SCHEMA)
            )
        )

    def merge(self, delivery: DataFrame, delivery_id: str) -> MergeCounts:
        """Insert new orders and update those with a newer version. Repeating a merge is a no-op."""
        changes, counts = self.find_changes(delivery, delivery_id)
        if counts.inserted or counts.updated:
            self.store_changes(changes)
        log.info(
            "%s: inserted %d and updated %d orders",
            delivery_id,
            counts.inserted,
            counts.updated,
        )
        return counts

    def find_changes(
        self, delivery: DataFrame, delivery_id: str
    ) -> tuple[DataFrame, MergeCounts]:
        """Return the rows a merge would append and their counts. ``replaced`` holds the superseded row, if any."""
        self.revisions.finish_pending()
        changes, metrics = materialize_with_metrics(
            _with_change_metadata(
                get_newer_versions(delivery, self.revisions.read_or_empty()),
                delivery_id,
                col("replaced"),
            ),
            inserted=count_if(col("change_kind") == "inserted"),
            updated=count_if(col("change_kind") == "updated"),
        )
        return changes, MergeCounts(**metrics)

    def store_changes(self, changes: DataFrame, change_id: str | None = None) -> None:
        """Append the output of ``find_changes``, already range-partitioned by id. Idempotent per ``change_id``."""
        self._unshuffled.append(changes, change_id)

    def purge(self) -> int:
        """Remove superseded revisions by rewriting their month partitions, and return the number of rows written."""
        self.revisions.finish_pending()
        month_lookup = Lookup(
            self._corrections().select("first_load_month").distinct(),
            ["first_load_month"],
        )
        if month_lookup.is_empty:
            return 0
        current = month_lookup.join_onto(self._current(), "left_semi")
        return self.revisions.rewrite_partitions(current.withColumn("revision", lit(0)))

    def _corrections(self) -> DataFrame:
        return self.revisions.read_or_empty().filter(col("revision") > 0)

    def _current(self) -> DataFrame:
        superseded = self._corrections().select(
            "order_id", (col("revision") - 1).alias("revision")
        )
        return lookup_join(
            self.revisions.read_or_empty(),
            superseded,
            ["order_id", "revision"],
            "left_anti",
        )


def _with_change_metadata(
    versions: DataFrame, delivery_id: str, previous_row: Column
) -> DataFrame:
    load_month = coalesce(
        previous_row["first_load_month"],
        to_utc_month(col("_ingested_at")),
        lit("unknown"),
    )
    return versions.withColumns(
        {
            "change_kind": when(previous_row.isNull(), "inserted").otherwise("updated"),
            "changed_by": lit(delivery_id),
            "revision": coalesce(previous_row["revision"] + 1, lit(0)),
            "first_load_month": load_month,
        }
    )
