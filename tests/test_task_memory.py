"""Tests that per-task memory usage stays bounded as the table grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.plans.compaction import compact_raw
from ordermill.session import overriding
from ordermill.sources.storage import Storage
from ordermill.sources.zones import RawZone
from ordermill.streaming.monitors import FeedSessionMonitor
from ordermill.streaming.runner import StreamConfig
from tests.support import (
    assert_same_rows,
    parse_utc,
    data_files,
    make_order,
    create_orders_df,
    stop_at,
    task_metrics,
)


def get_post_shuffle_write_tasks(tasks: list[dict]) -> list[dict]:
    write_tasks = (task for task in tasks if task["Output Metrics"]["Records Written"])
    return [
        task
        for task in write_tasks
        if task["Shuffle Read Metrics"]["Total Records Read"]
    ]


def test_compaction_limits_dates_per_task_and_avoids_sort(spark, tmp_path):
    dates = [
        f"2025-{month:02}-{day:02}" for month in range(1, 5) for day in range(1, 21)
    ] + [None]
    orders_df = create_orders_df(spark, [make_order(order_date=date) for date in dates])
    zone = RawZone(spark, f"{tmp_path}/raw")
    for _ in range(2):
        zone.append(orders_df)
    with overriding(spark, {"spark.sql.shuffle.partitions": 1}), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        assert compact_raw(spark, zone.path) == 2 * len(dates)
    write_tasks = get_post_shuffle_write_tasks(tasks)
    assert (
        max(task["Output Metrics"]["Records Written"] for task in write_tasks) <= 2 * 20
    )
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}
    assert len(data_files(zone.path)) == len(dates)
    assert_same_rows(zone.read(), orders_df.unionByName(orders_df))


def test_resumed_compaction_avoids_sort_and_respects_session_config(spark, tmp_path):
    orders_df = create_orders_df(spark, [make_order()] * 1200)
    orders_df.repartition(12).write.partitionBy("order_date").parquet(f"{tmp_path}/raw")
    zone = RawZone(spark, f"{tmp_path}/raw")
    with stop_at(Storage, "touch", after=True):
        compact_raw(
            spark,
            zone.path,
            target_file_bytes=zone.data_files().agg(F.sum("length")).first()[0] // 4
            + 1,
        )
    with overriding(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        with task_metrics(spark, tmp_path / "log") as tasks:
            zone.finish_pending()
    assert [
        task["Peak Execution Memory"] for task in get_post_shuffle_write_tasks(tasks)
    ] == [0] * 4
    assert [name.endswith(".zstd.parquet") for name in data_files(zone.path)] == [
        True
    ] * 4
    assert_same_rows(zone.read(), orders_df)


def test_feed_session_monitor_splits_large_batch_into_small_tasks(spark, tmp_path):
    timestamps = [parse_utc(f"2025-03-15T06:00:{second:02}") for second in range(40)]
    orders_df = create_orders_df(
        spark, [make_order(_ingested_at=timestamp) for timestamp in timestamps]
    )
    orders_df.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(
        f"{tmp_path}/raw"
    )
    monitor = FeedSessionMonitor(spark, f"{tmp_path}/periods")
    large_file_conf = {
        "spark.sql.files.openCostInBytes": "16m",
        "spark.sql.files.minPartitionNum": 1,
    }
    with overriding(spark, large_file_conf), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        monitor.follow(
            RawZone(spark, f"{tmp_path}/raw").read_stream(),
            StreamConfig(f"{tmp_path}/checkpoint"),
        )
    assert max(task["Input Metrics"]["Records Read"] for task in tasks) == 10
    assert_same_rows(
        monitor.read(), [("landing/web", timestamps[0], timestamps[-1], 40)]
    )
