"""Check that streaming jobs match their batch equivalents regardless of where they are interrupted."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermill.operators.cleaning import prepare_orders
from ordermill.operators.summaries import category_summary
from ordermill.operators.versions import get_latest_versions
from ordermill.plans.compaction import compact_raw
from ordermill.queries.inputs import raw_orders
from ordermill.schema import ORDER_COLUMNS
from ordermill.session import run_concurrently
from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import Storage
from ordermill.sources.zones import RawZone
from ordermill.streaming.customer_totals import CustomerTotals
from ordermill.streaming.first_sightings import DistinctOrders, LiveCategorySummary
from ordermill.streaming.landing import FileQualityGate, ingest_stream, stream_landing
from ordermill.streaming.monitors import FeedSessionMonitor, WindowedQualityMonitor
from ordermill.streaming.runner import StreamConfig
from tests.support import (
    NAN,
    nullify_empty_dates,
    assert_same_rows,
    parse_utc,
    build_csv_text,
    data_files,
    make_order,
    create_orders_df,
    count_rows_in_new_files,
    collect_sorted_rows,
    stop_at,
    unreadable_rows,
    write_files,
)


class StreamingJobHarness:
    """Test harness that appends rows to a raw zone and restarts a streaming job to process them."""

    def __init__(self, spark, base_dir, job_type):
        self.spark = spark
        self.zone = RawZone(spark, f"{base_dir}/raw")
        self.run = StreamConfig(f"{base_dir}/checkpoint")
        self.job = job_type(spark, f"{base_dir}/table")

    def catch_up(self):
        self.job.follow(self.zone.read_stream(), self.run)

    def deliver(self, *rows):
        self.zone.append(create_orders_df(self.spark, rows))
        self.catch_up()
        return self.job.read()


def current_totals(raw):
    orders_df = prepare_orders(get_latest_versions(raw))
    return orders_df.groupBy("customer_id").agg(
        count("*"), F.sum("quantity"), F.sum("revenue")
    )


@pytest.mark.parametrize(
    ("job_type", "in_one_batch"),
    [
        (DistinctOrders, lambda raw: raw.select(*ORDER_COLUMNS).distinct()),
        (LiveCategorySummary, lambda raw: category_summary(prepare_orders(raw))),
        (CustomerTotals, current_totals),
    ],
    ids=["distinct orders", "category summary", "customer totals"],
)
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, awkward_dir, tmp_path, job_type, in_one_batch
):
    raw_df = raw_orders(spark, awkward_dir)
    harness = StreamingJobHarness(spark, tmp_path, job_type)
    *interrupted_batches, last_batch_df = raw_df.randomSplit([1.0, 1.0, 1.0], seed=0)
    for batch_df, after_commit in zip(interrupted_batches, (False, True)):
        harness.zone.append(batch_df)
        with stop_at(Storage, "touch", after=after_commit):
            harness.catch_up()
        harness.catch_up()
    harness.zone.append(last_batch_df)
    harness.catch_up()
    assert_same_rows(harness.job.read(), in_one_batch(nullify_empty_dates(raw_df)))


@pytest.mark.parametrize("typo", [1e14, 1e300])
def test_order_correction_replaces_previous_contribution_to_totals(
    spark, tmp_path, typo
):
    harness = StreamingJobHarness(spark, tmp_path, CustomerTotals)
    corrected_at = parse_utc("2025-04-01")
    harness.deliver(
        make_order("typo", unit_price=typo),
        make_order("kept", unit_price=0.05),
        make_order("moved", customer_id="gone"),
    )
    totals_df = harness.deliver(
        make_order("typo", quantity=0, _ingested_at=corrected_at),
        make_order("moved", customer_id="new", _ingested_at=corrected_at),
        make_order("kept", unit_price=99.0, _ingested_at=parse_utc("2025-01-01")),
    )
    assert collect_sorted_rows(totals_df) == [("CUST1", 1, 2, 0.1), ("new", 1, 2, 10.0)]
    assert collect_sorted_rows(
        harness.job.current_orders(), "order_id", "quantity"
    ) == [("kept", 2), ("moved", 2), ("typo", 0)]


def test_totals_handle_extreme_amounts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CustomerTotals)
    large_prices = {"typo": 1e300, "overflow": 1e308, "large": 1e15}
    small_orders = [
        make_order(name, customer_id=name, unit_price=price)
        for name, price in {"tiny": 1e-13, "least": 5e-324}.items()
    ]
    totals_df = harness.deliver(
        *small_orders,
        *(make_order(name, unit_price=price) for name, price in large_prices.items()),
    )
    assert collect_sorted_rows(totals_df)[0] == ("CUST1", 3, 6, float("inf"))
    totals_df = harness.deliver(
        *(
            make_order(name, _ingested_at=parse_utc("2025-04-01"))
            for name in ("typo", "overflow")
        )
    )
    assert collect_sorted_rows(totals_df) == [
        ("CUST1", 3, 6, 2e15 + 20),
        ("least", 1, 2, 1e-323),
        ("tiny", 1, 2, 2e-13),
    ]


def test_small_batch_avoids_full_order_scan_and_full_customer_rewrite(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CustomerTotals)
    harness.deliver(
        *(make_order(f"ORD{index:08}", customer_id=f"C{index}") for index in range(300))
    )
    files_before = data_files(tmp_path / "table")
    with unreadable_rows(tmp_path / "table" / "orders"):
        totals_df = harness.deliver(make_order("ORD00090000", customer_id="C7"))
    assert count_rows_in_new_files(tmp_path / "table", files_before) == 2
    assert totals_df.count() == 300 and collect_sorted_rows(
        totals_df.filter("order_count > 1")
    ) == [("C7", 2, 4, 20.0)]


def test_stream_can_be_opened_before_zone_has_partitions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DistinctOrders)
    harness.zone.replace(create_orders_df(spark, []))
    stream_df = harness.zone.read_stream()
    harness.zone.append(create_orders_df(spark, [make_order()]))
    harness.job.follow(stream_df, harness.run)
    assert_same_rows(harness.job.read(), harness.zone.read().select(*ORDER_COLUMNS))


def test_rejects_new_checkpoint_for_non_empty_table(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, WindowedQualityMonitor)
    harness.deliver(make_order())
    harness.run = StreamConfig(f"{tmp_path}/another checkpoint")
    with pytest.raises(ValueError, match="has written before"):
        harness.catch_up()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, WindowedQualityMonitor)
    harness.run = StreamConfig(harness.run.checkpoint_path, interval="200 milliseconds")
    harness.zone.append(create_orders_df(spark, [make_order()]))

    def append_batch_and_stop():
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            harness.zone.append(create_orders_df(spark, [make_order()]))
            while (
                collect_sorted_rows(harness.job.read(), "row_count") != [(2,)]
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
        finally:
            query.stop()

    run_concurrently(spark, [harness.catch_up, append_batch_and_stop])
    assert collect_sorted_rows(harness.job.read(), "row_count") == [(2,)]


def test_late_row_updates_existing_window(spark, as_if_large, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, WindowedQualityMonitor)
    harness.deliver(
        make_order(_ingested_at=parse_utc("2025-01-01T10:00")),
        make_order(unit_price=NAN, _ingested_at=parse_utc("2026-01-01T10:05")),
    )
    windows_df = harness.deliver(
        make_order(
            None,
            order_date=None,
            quantity=0,
            _ingested_at=parse_utc("2025-01-01T10:04:59.999999"),
        )
    )
    assert collect_sorted_rows(windows_df) == [
        (parse_utc("2025-01-01T10:00"), 2, 1, 1, 0, False),
        (parse_utc("2026-01-01T10:05"), 1, 0, 0, 0, True),
    ]


def test_late_row_merges_two_sessions(spark, as_if_large, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FeedSessionMonitor)
    start = parse_utc("2025-03-01")
    at_gap_limit = parse_utc("2025-03-03")
    past_gap_limit = parse_utc("2025-03-05T00:00:00.000001")
    sessions_df = harness.deliver(
        *(
            make_order(_ingested_at=timestamp)
            for timestamp in (start, start, at_gap_limit, past_gap_limit)
        )
    )
    assert collect_sorted_rows(sessions_df) == [
        ("landing/web", start, at_gap_limit, 3),
        ("landing/web", past_gap_limit, past_gap_limit, 1),
    ]
    sessions_df = harness.deliver(
        make_order(_ingested_at=parse_utc("2025-03-04")),
        make_order(_ingested_at=start, _source_file="loose.csv"),
    )
    assert collect_sorted_rows(sessions_df) == [
        ("", start, start, 1),
        ("landing/web", start, past_gap_limit, 5),
    ]


def test_landing_files_are_ingested_exactly_once_across_restarts_and_compaction(
    spark, tmp_path
):
    def run_ingestion():
        ingest_stream(
            stream_landing(spark, f"{tmp_path}/landing"),
            f"{tmp_path}/raw",
            StreamConfig(f"{tmp_path}/saved"),
        )

    record = "A,C,P,2025-01-05,1,2,toys"
    write_files(tmp_path / "landing", {"1.csv": build_csv_text(record, record)})
    with stop_at(Dataset, "append", after=True):
        run_ingestion()
    write_files(
        tmp_path / "landing", {"2.csv": build_csv_text(record), "empty.csv": ""}
    )
    run_ingestion()
    assert compact_raw(spark, f"{tmp_path}/raw") == 3
    write_files(tmp_path / "landing", {"copied late.csv": build_csv_text(record)})
    os.utime(
        tmp_path / "landing" / "copied late.csv",
        (0, parse_utc("2020-01-01").timestamp()),
    )
    for _ in range(2):
        run_ingestion()
    file_counts_df = (
        RawZone(spark, f"{tmp_path}/raw")
        .read()
        .groupBy("_source_file", "_ingested_at")
        .count()
    )
    assert collect_sorted_rows(file_counts_df, "_source_file", "count") == [
        ("1.csv", 2),
        ("2.csv", 1),
        ("copied late.csv", 1),
    ]


def test_quality_gate_quarantines_only_invalid_files(spark, tmp_path):
    file_contents = {
        "good.csv": build_csv_text(
            "A,C,P,2025-01-05,2,2.5,toys", "B,C,P,2025-01-05,some,1,toys"
        ),
        "bad.csv": build_csv_text(
            "D,C,P,2025-01-05,1,1,toys", "E,C,P,2025-01-05,0,1,toys"
        ),
        "header only.csv": build_csv_text(),
    }
    records = stream_landing(
        spark, write_files(tmp_path / "landing", file_contents), max_files_per_batch=2
    )
    gate = FileQualityGate(spark, f"{tmp_path}/validated")
    config = StreamConfig(f"{tmp_path}/saved")
    with stop_at(Dataset, "append", call=2):
        gate.follow(records, config)
    gate.follow(records, config)
    assert collect_sorted_rows(gate.read()) == [
        ("bad.csv", 2, False, 0, 0.0),
        ("good.csv", 2, True, 1, 5.0),
    ]
    assert collect_sorted_rows(gate.quarantine.read(), "order_id") == [("D",), ("E",)]
    assert collect_sorted_rows(
        gate.orders.read(), "order_id", "category", "order_month"
    ) == [("A", "TOYS", "2025-01")]
