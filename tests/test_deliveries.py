"""Tests for schema drift, feed folders, file reloads, and the I/O of small incremental loads."""

from __future__ import annotations

import pytest

from ordermill.plans.compaction import compact_raw
from ordermill.plans.gated_run import GatedPipeline
from ordermill.plans.ingest import append_new_files, ingest_csv
from ordermill.plans.inventory import build_source_inventory
from ordermill.plans.publish import measure_published_months, reopen_curated
from ordermill.plans.reload import ReloadCounts, reload_files
from ordermill.plans.transform import transform_raw
from ordermill.plans.upsert import CurrentOrders, MergeCounts
from ordermill.plans.validate import validate_raw
from ordermill.sources.catalog import scratch_database
from ordermill.sources.datasets import Dataset
from ordermill.sources.zones import RawZone, ValidatedZone
from tests.support import (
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

REORDERED_COLUMNS_CSV = (
    '\ufeffOrder_ID , product_id,customer_id,note,order_date,quantity,unit_price,"category"\r\n'
    "A,P,C,,2025-01-05,2,3,toys\r\n"
)
RENAMED_COLUMN_CSV = (
    "order_id,customer_id,product_id,order_date,quantity,unit_price,kind\n"
)


def test_run_by_header_accepts_reordered_columns_and_fails_on_missing_column(
    spark, tmp_path, caplog
):
    write_files(
        tmp_path / "landing",
        {
            "a.csv": REORDERED_COLUMNS_CSV,
            "b.csv": build_csv_text("B,C,P,2025-01-06,1,3"),
            "c.csv": RENAMED_COLUMN_CSV,
        },
    )
    with scratch_database(spark) as database:
        pipeline = GatedPipeline(spark, str(tmp_path), database, by_header=True)
        assert pipeline.run().verdict.passed
        write_files(
            tmp_path / "landing",
            {
                "c.csv": RENAMED_COLUMN_CSV
                + "D,C,P,2025-01-06,1,3,toys\nE,C,P,2025-01-07,1,3,toys"
            },
        )
        report = pipeline.run()
        assert [
            (failure.rule.subject, failure.bad_files)
            for failure in report.verdict.failures
        ] == [("category", 1)]
        assert "c.csv lacks the column category" in caplog.text
        published = collect_sorted_rows(
            pipeline.read_published("orders"), "order_id", "customer_id", "product_id"
        )
        assert published == [("A", "C", "P"), ("B", "C", "P")]


@pytest.mark.parametrize(
    ("drifted_day", "column"),
    [(1, "category"), (2, "category"), (2, "quantity"), (1, "unit_price")],
)
def test_validation_fails_when_any_raw_file_is_missing_a_column(
    spark, tmp_path, drifted_day, column
):
    for day in (1, 2):
        df = (
            create_orders_df(spark, [make_order(str(day), **{column: None})])
            .drop("order_date")
            .coalesce(1)
        )
        df.drop(*[column] * (day == drifted_day)).write.parquet(
            f"{tmp_path}/order_date=2025-01-0{day}"
        )
    failures = validate_raw(spark, str(tmp_path)).failures
    assert [
        (failure.rule.kind, failure.rule.subject, failure.bad_files)
        for failure in failures
    ] == [("column_exists", column, 1)]


def test_quoted_carriage_return_fails_validation(spark, tmp_path):
    write_files(
        tmp_path / "landing",
        {
            "a.csv": build_csv_text(
                'A,C,P,2025-01-05,1,3,"toys\r"', "B,C,P,2025-01-05,1,3,toys\r"
            )
        },
    )
    failures = GatedPipeline(spark, str(tmp_path), "unused").run().verdict.failures
    assert [(failure.rule.kind, failure.bad_rows) for failure in failures] == [
        ("in_set", 1)
    ]


@pytest.mark.parametrize("by_header", [False, True])
def test_feed_folders_distinguish_files_with_the_same_name(spark, tmp_path, by_header):
    landing_dir = tmp_path / "50% landing"
    raw_path = f"{tmp_path}/raw"
    write_files(
        landing_dir / "web", {"a.csv": build_csv_text("A,C,P,d,1", "A,C,P,d,2", ",C")}
    )
    write_files(
        landing_dir / "stores" / "k=ö+1",
        {"a.csv": build_csv_text("B"), "empty.csv": build_csv_text()},
    )
    with pytest.raises(ValueError, match="only subfolders"):
        ingest_csv(spark, str(landing_dir), raw_path)
    assert (
        ingest_csv(
            spark, str(landing_dir), raw_path, by_header=by_header, feed_folders=True
        )
        == 4
    )
    expected = [
        ("stores/k=ö+1/a.csv", "stores/k=ö+1", 1, 1, 0),
        ("web/a.csv", "web", 3, 1, 3),
    ]
    assert (
        collect_sorted_rows(build_source_inventory(spark, raw_path, str(landing_dir)))
        == expected
    )


def test_reopen_curated_restores_tables_from_existing_files(spark, tmp_path):
    curated_path = f"{tmp_path}/curated"
    with scratch_database(spark) as database:
        GatedPipeline(spark, str(tmp_path), database).run(
            create_orders_df(
                spark, [make_order("A"), make_order("B", customer_id="other")]
            )
        )
        schema = spark.table(f"{database}.orders").schema
        files_before = data_files(curated_path)
    with scratch_database(spark, database):
        with pytest.raises(FileNotFoundError, match="orders"):
            reopen_curated(spark, str(tmp_path), database)
        for _ in range(2):
            reopen_curated(spark, curated_path, database)
        row_counts = {"category_summary": 1, "customer_summary": 2, "orders": 2}
        expected = [
            (table_name, "2025-03", row_count, 20.0)
            for table_name, row_count in row_counts.items()
        ]
        assert (
            collect_sorted_rows(measure_published_months(spark, database)) == expected
        )
        assert (
            spark.table(f"{database}.orders").schema == schema
            and data_files(curated_path) == files_before
        )


def make_file_orders(source_file: str, *dates: str | None) -> list[dict]:
    return [
        make_order(f"on {date}", order_date=date, _source_file=source_file)
        for date in dates
    ]


UNCHANGED_ORDERS = make_file_orders("same.csv", "2025-01-10", "")
LOADED_ORDERS = (
    UNCHANGED_ORDERS
    + make_file_orders("wrong.csv", "2025-02-10", "2025-03-10", "x" * 50)
    + make_file_orders("neighbour.csv", "2025-03-10")
)
ACCEPTED_ORDERS = make_file_orders("wrong.csv", "2025-03-11") + make_file_orders(
    "new.csv", "2025-04-10", "2025-04-10"
)
DUPLICATE_FILE_ORDERS = UNCHANGED_ORDERS[::-1] + make_file_orders(
    "copy of wrong.csv", "2025-02-10", "2025-03-10", "x" * 50
)


def create_zones(spark, base_dir, rows) -> tuple[RawZone, ValidatedZone]:
    RawZone(spark, f"{base_dir}/raw").replace(create_orders_df(spark, rows))
    transform_raw(spark, f"{base_dir}/raw", f"{base_dir}/validated")
    return RawZone(spark, f"{base_dir}/raw"), ValidatedZone(
        spark, f"{base_dir}/validated"
    )


def test_retried_reload_matches_full_rebuild_and_skips_unaffected_months(
    spark, tmp_path
):
    raw_zone, validated_zone = create_zones(spark, tmp_path / "kept", LOADED_ORDERS)
    january_files = {
        name: mtime
        for name, mtime in data_files(tmp_path / "kept").items()
        if "2025-01" in name
    }

    def run_reload() -> ReloadCounts:
        return reload_files(
            create_orders_df(spark, ACCEPTED_ORDERS + DUPLICATE_FILE_ORDERS),
            raw_zone.path,
            f"{tmp_path}/kept/validated",
            "week=15",
        )

    with stop_at(Dataset, "rewrite_partitions", after=True):
        run_reload()
    with stop_at(Dataset, "replace_partitions", after=True):
        run_reload()
    assert run_reload() == ReloadCounts(added=1, replaced=1, skipped=2)
    files_after_reload = data_files(tmp_path / "kept")
    assert run_reload() == ReloadCounts(added=1, replaced=1, skipped=2)
    assert (
        data_files(tmp_path / "kept") == files_after_reload
        and len(january_files) == 4
        and january_files.items() < files_after_reload.items()
    )

    expected_rows = [
        row for row in LOADED_ORDERS if row["_source_file"] != "wrong.csv"
    ] + ACCEPTED_ORDERS
    rebuilt_raw_zone, rebuilt_validated_zone = create_zones(
        spark, tmp_path / "rebuilt", expected_rows
    )
    assert_same_rows(raw_zone.read(), rebuilt_raw_zone.read())
    for name, dataset in validated_zone.datasets().items():
        assert_same_rows(dataset.read(), rebuilt_validated_zone.datasets()[name].read())


def test_append_skips_scanning_files_in_ledger_and_detects_external_writes(
    spark, tmp_path
):
    raw_zone = RawZone(spark, str(tmp_path))
    day = "2025-01-10"
    append_new_files(
        create_orders_df(spark, make_file_orders("a.csv", day, None)), raw_zone.path
    )
    with unreadable_rows(tmp_path):
        appended_df = append_new_files(
            create_orders_df(
                spark, make_file_orders("a.csv", day) + make_file_orders("b.csv", day)
            ),
            raw_zone.path,
        )
    assert collect_sorted_rows(appended_df, "_source_file") == [("b.csv",)]
    raw_zone.append(create_orders_df(spark, make_file_orders("c.csv", day)))
    compact_raw(spark, raw_zone.path)
    incoming_df = create_orders_df(
        spark, [row for name in "abcd" for row in make_file_orders(f"{name}.csv", day)]
    )
    assert collect_sorted_rows(
        append_new_files(incoming_df, raw_zone.path), "_source_file"
    ) == [("d.csv",)]


def test_merge_prunes_by_id_range_and_writes_only_changed_rows(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path))
    existing_orders = [
        make_order(f"ORD{number:08}") for number in range(50_000, 50_200)
    ]
    table.load(create_orders_df(spark, existing_orders))
    with unreadable_rows(tmp_path):
        table.merge(
            create_orders_df(
                spark, [make_order("ORD00000001"), make_order("ORD00090001")]
            ),
            "first",
        )
        for day in (1, 2):
            files_before = data_files(tmp_path)
            updated_order = make_order(
                "ORD00090001", quantity=day, _ingested_at=parse_utc(f"2025-04-0{day}")
            )
            assert table.merge(
                create_orders_df(spark, [make_order("ORD00000001"), updated_order]),
                "later",
            ) == MergeCounts(0, 1)
            assert count_rows_in_new_files(tmp_path, files_before) == 1
    expected_df = create_orders_df(
        spark, [*existing_orders, make_order("ORD00000001"), updated_order]
    )
    assert_same_rows(table.read(), expected_df)
    assert (table.purge(), table.purge()) == (202, 0)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*expected_df.columns), expected_df
    )
