"""Tests for the shuffle volume of zone jobs and their summaries."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    format_string,
    lit,
    md5,
    sqrt,
    substring,
    when,
)

from ordermill.functions.rows import alias_columns
from ordermill.operators import versions
from ordermill.operators.cleaning import prepare_orders
from ordermill.operators.joins import BROADCAST_LIMIT_SETTING
from ordermill.operators.summaries import (
    category_summary,
    customer_summary,
    summarize_stored_orders_by_customer,
)
from ordermill.plans import transform
from ordermill.plans.reload import ReloadCounts, reload_files
from ordermill.plans.upsert import CurrentOrders, MergeCounts
from ordermill.session import overriding
from ordermill.sources.zones import RawZone, ValidatedZone
from tests.support import (
    NAN,
    assert_same_rows,
    data_files,
    make_order,
    create_orders_df,
    task_metrics,
)

ORDER_COUNT = 30_000


def create_large_orders_df(spark) -> DataFrame:
    """Create synthetic orders for a single date, spread across ten source files."""
    id_col = col("id")
    order_fields = make_order(
        md5(id_col.cast("string")), _source_file=format_string("%d.csv", id_col % 10)
    )
    return spark.range(ORDER_COUNT, numPartitions=2).select(
        *alias_columns(order_fields)
    )


def shuffled(tasks: list[dict], unit: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


@pytest.fixture
def without_summaries(monkeypatch):
    monkeypatch.setattr(transform, "_summarize", lambda *_: None)


def test_transform_and_reload_avoid_shuffling_date_partitioned_orders(
    spark, tmp_path, without_summaries
):
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    validated_path = f"{tmp_path}/validated"
    raw_zone.replace(create_large_orders_df(spark))
    with task_metrics(spark, tmp_path / "log") as tasks:
        transform.transform_raw(spark, raw_zone.path, validated_path)
        counts = reload_files(
            create_orders_df(spark, [make_order(_source_file="0.csv")]),
            raw_zone.path,
            validated_path,
            "fix",
        )
    assert 0 < shuffled(tasks, "Records") < ORDER_COUNT / 100
    assert counts == ReloadCounts(added=0, replaced=1, skipped=0)
    assert (
        raw_zone.read().count()
        == ValidatedZone(spark, validated_path).orders.read().count()
        == ORDER_COUNT * 9 // 10 + 1
    )


def test_large_reload_does_not_fragment_raw_files(
    spark, as_if_large, tmp_path, without_summaries
):
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    raw_zone.replace(create_large_orders_df(spark))
    reload_files(
        create_orders_df(spark, [make_order(_source_file="0.csv")]),
        raw_zone.path,
        f"{tmp_path}/validated",
        "fix",
    )
    assert len(data_files(raw_zone.path)) == 1


def test_transform_compacts_small_raw_files_by_month(
    spark, tmp_path, without_summaries
):
    daily_orders = [make_order(order_date=f"2025-03-{day}") for day in range(10, 30)]
    RawZone(spark, f"{tmp_path}/raw").replace(create_orders_df(spark, daily_orders))
    transform.transform_raw(spark, f"{tmp_path}/raw", f"{tmp_path}/validated")
    assert len(data_files(tmp_path / "validated")) == 1


def test_stored_customer_summary_shuffles_orders_once_and_handles_skew(
    spark, as_if_large, tmp_path
):
    skewed_customer_id = when(crc32("order_id") % 2 == 0, "guest").otherwise(
        substring("order_id", 1, 3)
    )
    raw_df = create_large_orders_df(spark).withColumn("customer_id", skewed_customer_id)
    zone = ValidatedZone(spark, f"{tmp_path}/validated")
    zone.orders.replace(
        prepare_orders(raw_df.unionByName(raw_df.filter("_source_file = '0.csv'")))
    )
    with overriding(spark, {BROADCAST_LIMIT_SETTING: 1_000_000}), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        summary = summarize_stored_orders_by_customer(zone.orders.read()).collect()
    assert_same_rows(summary, customer_summary(zone.orders.read()))
    assert shuffled(tasks, "Records") <= zone.orders.read().count()
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < ORDER_COUNT / 2
    )


def test_category_summary_does_not_shuffle_per_order_amounts(spark, tmp_path):
    shuffle_bytes = []
    for price in (lit(5.0), sqrt(crc32("order_id") + 1)):
        orders_df = prepare_orders(
            create_large_orders_df(spark).withColumn("unit_price", price)
        )
        with task_metrics(spark, tmp_path / f"log-{len(shuffle_bytes)}") as tasks:
            summary = category_summary(orders_df).collect()
        shuffle_bytes.append(shuffled(tasks, "Bytes"))
        revenue, mean_price = orders_df.agg(F.sum("revenue"), avg("unit_price")).first()
        assert_same_rows(
            summary, [("FOOD", "2025-03", revenue, ORDER_COUNT, mean_price)]
        )
    constant_price_bytes, varied_price_bytes = shuffle_bytes
    assert varied_price_bytes < 1.05 * constant_price_bytes


def test_large_merge_shuffles_each_version_once_and_range_partitions_by_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "_VERSIONS_PER_TASK", ORDER_COUNT // 3, raising=False)
    table_dir = tmp_path / "orders"
    table = CurrentOrders(spark, str(table_dir))
    orders_df = spark.range(ORDER_COUNT, numPartitions=2).select(
        *alias_columns(make_order(format_string("ORD%08d", "id")))
    )
    table.load(orders_df)
    files_before = data_files(table_dir)
    updates_df = orders_df.withColumn("quantity", lit(3))
    hot_key_df = orders_df.withColumn("order_id", lit("unknown"))
    with overriding(spark, {BROADCAST_LIMIT_SETTING: 1_000_000}), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        counts = table.merge(updates_df.unionByName(hot_key_df), "fix")
    assert counts == MergeCounts(inserted=1, updated=ORDER_COUNT)
    assert shuffled(tasks, "Records") < 2.1 * ORDER_COUNT
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < ORDER_COUNT / 2
    )
    ids_per_file = sorted(
        pq.read_table(table_dir / name)["order_id"].to_pylist()
        for name in data_files(table_dir).keys() - files_before
    )
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == sorted(
        sum(ids_per_file, [])
    )


@pytest.mark.parametrize("limit", [0, 1_000_000], ids=["shuffled", "broadcast"])
def test_merge_keeps_latest_versions_with_nulls_duplicates_and_empty_input(
    spark, tmp_path, limit
):
    null_row = dict.fromkeys(make_order(), None)
    initial_rows = [
        make_order("same"),
        make_order("same"),
        make_order("alone"),
        make_order("price"),
        make_order("kept"),
        make_order(None),
        make_order(""),
    ]
    upserts = [
        make_order("price", unit_price=NAN),
        make_order("", quantity=3),
        null_row | {"order_id": "blank"},
    ] * 2
    incoming_rows = [
        *upserts,
        make_order("same"),
        make_order("kept", customer_id=None),
        null_row,
    ]
    table = CurrentOrders(spark, str(tmp_path))
    with overriding(spark, {BROADCAST_LIMIT_SETTING: limit}):
        counts = [
            table.merge(create_orders_df(spark, rows), "next")
            for rows in (initial_rows, [], incoming_rows, incoming_rows)
        ]
    assert counts == [
        MergeCounts(5, 0),
        MergeCounts(0, 0),
        MergeCounts(1, 2),
        MergeCounts(0, 0),
    ]
    assert_same_rows(
        table.read(),
        create_orders_df(
            spark,
            [*upserts[:3], make_order("same"), make_order("alone"), make_order("kept")],
        ),
    )
