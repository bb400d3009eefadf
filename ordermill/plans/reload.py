"""Reload a delivery whose files may be corrections or duplicates of previously loaded files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from ordermill.functions.dates import parse_month
from ordermill.functions.rows import union_by_name
from ordermill.functions.text import empty_to_null, is_in_null_safe
from ordermill.operators.joins import Lookup
from ordermill.operators.loads import compare_fingerprints, compute_fingerprints
from ordermill.plans.ledger import LEDGER_FOLDER, update_ledger
from ordermill.plans.transform import rebuild_months
from ordermill.schema import STRING, struct_of
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import materialize
from ordermill.sources.storage import Storage, require_disjoint_paths
from ordermill.sources.zones import RawZone

log = logging.getLogger(__name__)

_DECISION_SCHEMA = struct_of(_source_file=STRING, file_status=STRING, order_date=STRING)
_DECIDED, _DONE = "decided", "_DONE"


@dataclass(frozen=True)
class ReloadCounts:
    """Counts of the files in a delivery that were added, replaced or skipped as duplicates."""

    added: int
    replaced: int
    skipped: int


def reload_files(
    delivery: DataFrame, raw_path: str, validated_path: str, delivery_id: str
) -> ReloadCounts:
    """Add new files, replace the existing rows of rewritten files, and skip duplicate files.

    Only the date and month partitions that gain or lose rows are rewritten. The reload plan is computed once
    per ``delivery_id`` and persisted first, because a partially updated zone would produce a different plan.
    A retry applies the same plan, and rerunning a completed reload only reports its counts.
    """
    spark = delivery.sparkSession
    require_disjoint_paths(spark, raw_path, validated_path)
    zone = RawZone(spark, raw_path)
    storage = Storage(spark, raw_path)
    delivery = delivery.withColumn("order_date", empty_to_null(col("order_date")))
    plan = Dataset(
        spark,
        f"{raw_path}/{LEDGER_FOLDER}/delivery-{quote(delivery_id, safe='')}",
        _DECISION_SCHEMA,
    )
    if not plan.has_applied(_DECIDED):
        plan.append(_plan_reload(delivery, zone), _DECIDED)
    if not storage.exists(f"{plan.path}/{_DONE}"):
        _apply_reload(plan.read(), delivery, zone, validated_path)
        storage.touch(f"{plan.path}/{_DONE}")
    file_counts = dict(
        plan.read().groupBy("file_status").agg(count_distinct("_source_file")).collect()
    )
    counts = ReloadCounts(
        file_counts.pop("new", 0),
        file_counts.pop("rewritten", 0),
        skipped=sum(file_counts.values()),
    )
    log.info(
        "%s: added %d files, replaced %d and skipped %d",
        delivery_id,
        counts.added,
        counts.replaced,
        counts.skipped,
    )
    return counts


def _plan_reload(delivery: DataFrame, zone: RawZone) -> DataFrame:
    """Return each delivered file's status, with one row per order date in its incoming or existing rows."""
    incoming = materialize(compute_fingerprints(delivery, "order_date"))
    existing = materialize(update_ledger(zone).drop("data_file"))
    file_dates = union_by_name(incoming, existing).select("_source_file", "order_date")
    return (
        compare_fingerprints(incoming, existing)
        .join(file_dates, "_source_file")
        .distinct()
    )


def _apply_reload(
    plan: DataFrame, delivery: DataFrame, zone: RawZone, validated_path: str
) -> None:
    to_load = plan.filter(col("file_status").isin("new", "rewritten"))
    order_date = col("order_date")
    month_by_partition = dict(
        to_load.select(zone.folder_of(order_date), parse_month(order_date))
        .distinct()
        .collect()
    )
    if not month_by_partition:
        return
    file_lookup = Lookup(to_load.select("_source_file").distinct(), ["_source_file"])
    zone.replace_sources(
        without_them=lambda existing: file_lookup.join_onto(existing, "left_anti"),
        rows=file_lookup.join_onto(delivery, "left_semi"),
        folders=is_in_null_safe(order_date, month_by_partition),
        shuffles=file_lookup.needs_shuffle,
    )
    rebuild_months(
        zone.spark, zone.path, validated_path, set(month_by_partition.values())
    )
