"""Tests for the number of scans and file listings performed by zone jobs."""

from __future__ import annotations

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ordermill.plans import transform
from ordermill.plans.ingest import ingest_csv
from ordermill.plans.reload import ReloadCounts, reload_files
from ordermill.plans.transform import TransformCounts, transform_raw
from ordermill.plans.validate import validate_raw
from ordermill.schema import STRING, struct_of
from ordermill.session import clone_session
from ordermill.sources.datasets import Dataset
from ordermill.sources.zones import RawZone, ValidatedZone
from tests.support import (
    NAN,
    assert_same_rows,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    table,
    task_metrics,
    write_files,
)


def count_rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


@pytest.mark.parametrize("tiny_files", [False, True])
def test_transform_counts_and_cleans_raw_rows_in_one_scan(
    spark, tmp_path, monkeypatch, tiny_files
):
    monkeypatch.setattr(transform, "_summarize", lambda *_: None)
    monkeypatch.setattr(transform, "_has_tiny_files", lambda *_: tiny_files)
    rows = [
        make_order(),
        make_order(order_date=None),
        make_order(order_date="x" * 50),
        make_order(None),
        make_order(unit_price=NAN),
    ] * 20
    RawZone(spark, f"{tmp_path}/raw").replace(create_orders_df(spark, rows))
    with task_metrics(spark, tmp_path / "log") as tasks:
        counts = transform_raw(spark, f"{tmp_path}/raw", f"{tmp_path}/validated")
    assert counts == TransformCounts(rows_in=100, rows_out=60)
    assert count_rows_read(tasks) == 100


@pytest.mark.parametrize("row_count", [0, 2])
def test_transform_counts_input_rows_when_output_is_empty(spark, tmp_path, row_count):
    null_quantity_table = pa.Table.from_pylist([make_order(quantity=None)] * 2)
    pq.write_table(null_quantity_table.slice(0, row_count), tmp_path / "raw.parquet")
    assert transform_raw(
        spark, f"{tmp_path}/raw.parquet", f"{tmp_path}/validated"
    ) == TransformCounts(row_count, 0)


def test_stale_partitions_are_detected_with_one_file_listing(spark, tmp_path):
    dataset = Dataset(
        spark, f"{tmp_path}/50% data", struct_of(value=STRING, key=STRING), ["key"]
    )
    for value in ("first", "second"):
        dataset.append(
            table(
                spark,
                "value string, key string",
                [(value, key) for key in ("a", "b/c %", None, "d")],
            )
        )
    with task_metrics(spark, tmp_path / "log") as tasks, dataset.retiring_unwritten(
        ~col("key").eqNullSafe("d")
    ):
        dataset.replace_partitions(
            table(spark, "value string, key string", [("new", "a")])
        )
    assert collect_sorted_rows(dataset.read()) == [
        ("first", "d"),
        ("new", "a"),
        ("second", "d"),
    ]
    assert count_rows_read(tasks) == 6


def test_reload_preserves_null_groups_and_duplicates_and_ignores_empty_input(
    spark, tmp_path
):
    raw_path = f"{tmp_path}/raw"
    validated_path = f"{tmp_path}/validated"
    RawZone(spark, raw_path).replace(
        create_orders_df(spark, [make_order(), make_order(order_date="2025/03/14")])
    )
    transform_raw(spark, raw_path, validated_path)
    updated_rows = [
        make_order(order_date="", category=None),
        make_order(order_date=None, category=None),
        make_order(None),
    ]
    assert reload_files(
        create_orders_df(spark, updated_rows), raw_path, validated_path, "odd"
    ) == ReloadCounts(0, 1, 0)
    assert reload_files(
        create_orders_df(spark, []), raw_path, validated_path, "empty"
    ) == ReloadCounts(0, 0, 0)
    assert RawZone(spark, raw_path).read().count() == 3
    assert_same_rows(
        ValidatedZone(spark, validated_path).category_summary.read(),
        [(None, None, 20.0, 1, 5.0)],
    )


def test_small_file_header_and_record_scans_use_same_task_count(spark, tmp_path):
    untuned_spark = clone_session(spark, {"spark.sql.files.minPartitionNum": 1})
    untuned_spark.conf.unset("spark.sql.files.openCostInBytes")
    # Synthetic input files.
    landing_path = write_files(
        tmp_path / "landing",
        {f"{index}.csv": "quantity,order_id\n1,A\n" for index in range(40)},
    )
    with task_metrics(spark, tmp_path / "log") as tasks:
        assert (
            ingest_csv(untuned_spark, landing_path, f"{tmp_path}/raw", by_header=True)
            == 40
        )
    assert [count_rows_read([task]) for task in tasks if count_rows_read([task])] == [
        80,
        40,
    ]


def test_validation_infers_schema_once_and_counts_nulls_duplicates_and_missing_columns(
    spark, tmp_path
):
    # Synthetic input files with deliberate data quality issues.
    header = "order_id,customer_id,product_id,order_date,quantity,unit_price\n"
    file_contents = {
        "a.csv": header + "A,C\nA,C\n,\n",
        "header only.csv": header,
        "empty.csv": "",
    }
    ingest_csv(
        spark,
        write_files(tmp_path / "landing", file_contents),
        f"{tmp_path}/raw",
        by_header=True,
    )
    with mock.patch.object(
        RawZone, "_scan_as_found", autospec=True, side_effect=RawZone._scan_as_found
    ) as scan_spy:
        verdict = validate_raw(spark, f"{tmp_path}/raw")
    expected = {
        "missing_category": 1,
        "null_order_id": 1,
        "null_customer_id": 1,
        "repeated_order_id": 2,
    }
    assert {
        failure.name: failure.violations for failure in verdict.failures
    } == expected
    assert scan_spy.call_count == 1
