"""Tests that transform, publish, full-pipeline and incremental jobs write correct output and preserve other data."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ordermill.operators.versions import get_latest_versions
from ordermill.plans.compaction import compact_raw
from ordermill.plans.gated_run import GatedPipeline
from ordermill.plans.publish import publish_curated
from ordermill.plans.transform import (
    TransformCounts,
    reconcile,
    refresh_months,
    transform_raw,
)
from ordermill.plans.upsert import CurrentOrders, MergeCounts
from ordermill.queries.inputs import raw_orders, source_orders
from ordermill.queries.zones import ingest_rows_to_raw
from ordermill.schema import ORDER_COLUMNS, RAW_COLUMNS
from ordermill.sources.catalog import scratch_database
from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import Storage
from ordermill.sources.zones import RawZone, ValidatedZone
from tests.support import (
    SimulatedCrash,
    nullify_empty_dates,
    assert_same_rows,
    parse_utc,
    data_files,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    stop_at,
)

HISTORICAL_ORDERS = [
    make_order("A", order_date="2025-01-10"),
    make_order("B", order_date="2025-02-10"),
    make_order("C", order_date=None),
]


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


def run_transform(spark, base_dir, rows) -> TransformCounts:
    RawZone(spark, f"{base_dir}/raw").replace(create_orders_df(spark, rows))
    return transform_raw(spark, f"{base_dir}/raw", f"{base_dir}/validated")


def get_matching_files(base_dir, substring: str) -> dict:
    return {
        name: mtime for name, mtime in data_files(base_dir).items() if substring in name
    }


def test_raw_ingestion_preserves_typed_rows(spark, awkward_dir):
    assert_same_rows(
        ingest_rows_to_raw(spark, awkward_dir).select(*ORDER_COLUMNS),
        source_orders(spark, awkward_dir),
    )


def test_transform_reports_row_counts_and_partitions_by_month(spark, tmp_path):
    assert run_transform(
        spark, tmp_path, [*HISTORICAL_ORDERS, make_order("D", quantity=0)]
    ) == TransformCounts(rows_in=4, rows_out=3)
    for dataset in ("orders/order_year=2025", "customer_summary", "category_summary"):
        assert get_matching_files(tmp_path, f"validated/{dataset}/order_month=2025-02/")


def test_reconciliation_flags_mismatched_months(spark, tmp_path):
    run_transform(spark, tmp_path, HISTORICAL_ORDERS)
    summary = ValidatedZone(spark, f"{tmp_path}/validated").category_summary
    january_df = summary.read().filter("order_month = '2025-01'")
    summary.rewrite_partitions(january_df.withColumn("total_revenue", lit(10.01)))
    RawZone(spark, f"{tmp_path}/raw").append(
        create_orders_df(spark, [make_order("late", order_date="n/a")])
    )
    reconciliation_df = reconcile(spark, f"{tmp_path}/raw", f"{tmp_path}/validated")
    assert_same_rows(
        reconciliation_df.select("order_month", "balanced"),
        [("2025-01", False), ("2025-02", True), (None, False)],
    )


def test_retried_refresh_matches_full_rebuild_and_preserves_other_partitions(
    spark, tmp_path
):
    batch_rows = [
        make_order("B", order_date="2025-02-11"),
        make_order("D", order_date="2026-03-01"),
        make_order("E", order_date="?"),
    ]
    run_transform(spark, tmp_path / "rebuilt", HISTORICAL_ORDERS + batch_rows)
    run_transform(spark, tmp_path / "kept", HISTORICAL_ORDERS)
    validated_path = f"{tmp_path}/kept/validated"
    january_files = get_matching_files(validated_path, "2025-01")
    with stop_at(Dataset, "replace_partitions"):
        refresh_months(create_orders_df(spark, batch_rows), validated_path, "march")
    assert set(
        refresh_months(create_orders_df(spark, batch_rows), validated_path, "march")
    ) == {"2025-02", "2026-03", None}
    rebuilt_datasets = ValidatedZone(spark, f"{tmp_path}/rebuilt/validated").datasets()
    for name, dataset in ValidatedZone(spark, validated_path).datasets().items():
        assert_same_rows(dataset.read(), rebuilt_datasets[name].read())
    assert (
        len(january_files) == 3
        and get_matching_files(validated_path, "2025-01") == january_files
    )


def test_publish_creates_unpartitioned_external_tables(spark, tmp_path):
    run_transform(spark, tmp_path, HISTORICAL_ORDERS)
    for _ in range(2):
        counts = publish_curated(
            spark, f"{tmp_path}/validated", f"{tmp_path}/it's curated", "shop"
        )
    assert counts == {"orders": 3, "customer_summary": 3, "category_summary": 3}
    for name, dataset in (
        ValidatedZone(spark, f"{tmp_path}/validated").datasets().items()
    ):
        assert_same_rows(spark.sql(f"SELECT * FROM shop.{name}"), dataset.read())
    spark.sql("DROP DATABASE shop CASCADE")
    assert {
        name.rpartition("/")[0] for name in data_files(tmp_path / "it's curated")
    } == counts.keys()


def test_failed_validation_leaves_downstream_zones_and_tables_unchanged(
    spark, tmp_path, database
):
    pipeline = GatedPipeline(spark, str(tmp_path), database)
    assert (
        pipeline.run(create_orders_df(spark, HISTORICAL_ORDERS)).published["orders"]
        == 3
    )
    files_before = data_files(pipeline.zones.validated), data_files(
        pipeline.zones.curated
    )
    report = pipeline.run(create_orders_df(spark, [make_order("X"), make_order("X")]))
    assert [failure.name for failure in report.verdict.failures] == [
        "repeated_order_id"
    ] and not report.published
    assert (
        data_files(pipeline.zones.validated),
        data_files(pipeline.zones.curated),
    ) == files_before
    assert spark.table(f"{database}.orders").count() == 3


def test_pipeline_retries_only_failed_stage(spark, tmp_path, database):
    pipeline = GatedPipeline(spark, str(tmp_path), database)
    stages = mock.Mock(
        **{
            "transform.side_effect": [SimulatedCrash, None],
            "validate.return_value.passed": True,
        }
    )
    stage_mocks = {
        name: getattr(stages, name)
        for name in ("ingest", "validate", "transform", "publish")
    }
    with mock.patch.multiple(pipeline, **stage_mocks):
        pipeline.run()
    assert [call[0] for call in stages.mock_calls] == [
        "ingest",
        "validate",
        "transform",
        "transform",
        "publish",
    ]


def test_pipeline_aborts_without_publishing_when_retry_fails(spark, tmp_path, database):
    pipeline = GatedPipeline(spark, str(tmp_path), database)
    with mock.patch.object(
        pipeline, "transform", side_effect=SimulatedCrash
    ) as mock_transform, pytest.raises(SimulatedCrash):
        pipeline.run(create_orders_df(spark, HISTORICAL_ORDERS))
    assert mock_transform.call_count == 2
    assert (
        not spark.catalog.tableExists(f"{database}.orders")
        and not (tmp_path / "curated").exists()
    )


STORED_ORDERS = [
    make_order("old", _ingested_at=parse_utc("2025-01-02")),
    make_order("moved"),
    make_order("resent"),
    make_order("outdated"),
]
CORRECTIONS = [
    make_order("moved", order_date="2024-12-31", _ingested_at=parse_utc("2025-04-01")),
    make_order("resent"),
    make_order("outdated", quantity=9, _ingested_at=parse_utc("2025-03-01")),
    make_order("new", _ingested_at=parse_utc("2025-04-01")),
    make_order(None),
]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path))
    table.load(create_orders_df(spark, STORED_ORDERS))
    january_files = get_matching_files(tmp_path, "2025-01")
    assert table.merge(create_orders_df(spark, CORRECTIONS), "april") == MergeCounts(
        inserted=1, updated=1
    )
    files_after_merge = data_files(tmp_path)
    assert table.merge(create_orders_df(spark, CORRECTIONS), "april") == MergeCounts(
        inserted=0, updated=0
    )
    assert (
        data_files(tmp_path) == files_after_merge
        and january_files
        and january_files.items() < files_after_merge.items()
    )
    change_kinds = dict(
        collect_sorted_rows(table.read_changes("april"), "order_id", "change_kind")
    )
    assert change_kinds == {
        "old": "kept",
        "moved": "updated",
        "resent": "kept",
        "outdated": "kept",
        "new": "inserted",
    }


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_merge_completes_on_retry(spark, tmp_path, after):
    table = CurrentOrders(spark, f"{tmp_path}/current")
    table.merge(create_orders_df(spark, STORED_ORDERS), "first")
    with stop_at(Storage, "touch", after=after):
        table.merge(create_orders_df(spark, CORRECTIONS), "april")
    table.merge(create_orders_df(spark, CORRECTIONS), "april")
    expected_df = get_latest_versions(
        create_orders_df(spark, STORED_ORDERS + CORRECTIONS)
    )
    assert_same_rows(table.read(), expected_df.select(*RAW_COLUMNS))


@pytest.fixture
def fragmented(spark, awkward_dir, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    for batch_df in raw_orders(spark, awkward_dir).randomSplit([1.0, 1.0, 1.0], seed=0):
        zone.append(batch_df)
    return zone


def count_files_per_partition(zone) -> Counter:
    return Counter(name.partition("/")[0] for name in data_files(zone.path))


def test_compaction_preserves_rows_and_is_idempotent(
    spark, as_if_large, awkward_dir, fragmented
):
    assert max(count_files_per_partition(fragmented).values()) == 3
    assert compact_raw(spark, fragmented.path) > 0
    assert set(count_files_per_partition(fragmented).values()) == {1}
    assert_same_rows(
        fragmented.read(), nullify_empty_dates(raw_orders(spark, awkward_dir))
    )
    assert compact_raw(spark, fragmented.path) == 0


def test_compaction_recovers_from_interrupted_swap_without_data_loss(
    spark, awkward_dir, fragmented, tmp_path
):
    with stop_at(Storage, "touch", after=True):
        compact_raw(spark, fragmented.path)
    # Simulate the worst case: a partition's old files are deleted but its compacted file is not yet in place.
    for name in get_matching_files(tmp_path, "2025-03-14"):
        (tmp_path / name).unlink()
    appended_df = create_orders_df(spark, [make_order("meanwhile")])
    fragmented.append(appended_df)
    compact_raw(spark, fragmented.path)
    assert set(count_files_per_partition(fragmented).values()) == {1}
    assert_same_rows(
        fragmented.read(),
        nullify_empty_dates(raw_orders(spark, awkward_dir)).unionByName(appended_df),
    )


def test_compaction_splits_large_partition_across_tasks(spark, as_if_large, tmp_path):
    orders_df = create_orders_df(spark, [make_order()] * 1200)
    orders_df.repartition(12).write.partitionBy("order_date").parquet(f"{tmp_path}/raw")
    zone = RawZone(spark, f"{tmp_path}/raw")
    compact_raw(
        spark,
        zone.path,
        target_file_bytes=zone.data_files().agg(F.sum("length")).first()[0] // 4 + 1,
    )
    assert 1 < len(data_files(zone.path)) <= 4
    assert_same_rows(zone.read(), orders_df)
