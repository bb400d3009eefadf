"""Tests for CLI commands, their output and their exit codes."""

from __future__ import annotations

import re

import pytest

from ordermill.cli import main
from ordermill.plans.upsert import CurrentOrders
from ordermill.plans.validate import ResultStore
from ordermill.queries.sales import category_monthly_summary
from ordermill.sources.catalog import scratch_database
from ordermill.sources.zones import RawZone
from ordermill.streaming.first_sightings import LiveCategorySummary
from tests.support import (
    build_csv_text,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a command line, expanding ``@name`` to a path under ``tmp_path``."""
    write_files(
        tmp_path / "landing",
        {
            "a.csv": build_csv_text(
                "A,C,P,2025-01-05,2,2.5,toys", "B,C,P,2025-02-05,1,3,pets"
            )
        },
    )
    return lambda line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()], spark
    )


def test_pipeline_stages_run_individually(spark, command, tmp_path):
    assert command("ingest @landing @raw") == 0
    assert command("validate @raw --store @results monday") == 1
    assert command("validate @raw --suite basic") == 0
    assert command("quarantine @raw @screened") == 0
    assert command("transform @screened/outcome=accepted @validated") == 0
    assert command("reconcile @raw @validated") == 1
    with scratch_database(spark) as database:
        assert command(f"publish @validated @curated {database}") == 0
        assert collect_sorted_rows(spark.table(f"{database}.category_summary")) == [
            ("TOYS", "2025-01", 5.0, 1, 2.5)
        ]
    failures_df = ResultStore(spark, f"{tmp_path}/results").read().filter("NOT passed")
    assert collect_sorted_rows(failures_df, "run_id", "rule_name") == [
        ("monday", "unknown_category")
    ]


def test_full_run_followed_by_incremental_load(spark, command, tmp_path, capsys):
    with scratch_database(spark) as database:
        assert command(f"run @ {database} --retries 0") == 1
        assert command(f"run @ {database} --retries 0 --suite basic") == 0
    create_orders_df(
        spark, [make_order("late", order_date="2025-01-05")]
    ).write.parquet(f"{tmp_path}/delivery")
    for line in (
        "append @delivery @raw",
        "compact @raw",
        "refresh @delivery @validated d1",
        "upsert @raw @current d1",
    ):
        assert command(line) == 0
    assert command("inventory @raw") == 0
    assert re.search(r"'2025-01-05' +2 +4 +2 +2 +1\n", capsys.readouterr().out)
    assert command("reconcile @raw @validated") == 0
    assert CurrentOrders(spark, f"{tmp_path}/current").read().count() == 3


def test_json_header_and_table_ingest_commands(spark, command, tmp_path):
    write_files(
        tmp_path / "json", {"a.json": '{"order_id": "A"}\n{"order_id": "cut off'}
    )
    assert command("ingest-json @json @raw @broken") == 0
    assert command("ingest-by-header @landing @records") == 0
    assert command("ingest-table @records/outcome=loaded @raw") == 0
    assert collect_sorted_rows(
        RawZone(spark, f"{tmp_path}/raw").read(), "order_id", "unit_price"
    ) == [("A", 2.5), ("B", 3.0)]


def test_streams_can_be_chained(spark, command, tmp_path):
    assert command("stream ingest @landing @raw @ingest-progress") == 0
    assert (
        command("stream category-summary @raw @summary @summary-progress --max-files 1")
        == 0
    )
    summary_df = LiveCategorySummary(spark, f"{tmp_path}/summary").read()
    assert collect_sorted_rows(summary_df, "category", "total_revenue") == [
        ("PETS", 3.0),
        ("TOYS", 5.0),
    ]


def test_streaming_quality_gate_output_can_be_published(spark, command):
    with scratch_database(spark) as database:
        for line in (
            "stream gate @landing @good @progress",
            "summarize @good",
            f"publish @good @curated {database}",
        ):
            assert command(line) == 0
        assert collect_sorted_rows(
            spark.table(f"{database}.customer_summary"), "total_revenue"
        ) == [(3.0,), (5.0,)]


def test_explore_prints_every_section(command, capsys):
    assert command("explore @landing --csv") == 0
    report = capsys.readouterr().out
    for expected in (
        "Overview",
        "Schema and nulls",
        "Sample rows",
        "Amounts",
        "Rows per category",
        "'pets'",
        "2.75",
    ):
        assert expected in report


def test_reports_can_be_stored_as_tables(spark, command, tmp_path):
    assert (
        command("ingest @landing @raw") == command("explore @raw --output @report") == 0
    )
    assert command("inventory @raw --output @report") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/rows_per_category.parquet")
    ) == [("pets", 1), ("toys", 1)]
    assert spark.read.parquet(f"{tmp_path}/report/dates.parquet").count() == 2


def test_run_by_header_logs_how_to_reopen_tables(
    spark, command, tmp_path, capsys, caplog
):
    with scratch_database(spark) as database:
        assert (
            command(f"run @ {database} --suite basic --by-header --feed-folders") == 0
        )
    assert "later ones get the tables by reopening" in caplog.text
    with scratch_database(spark, database):
        assert (
            main(
                [
                    "sql",
                    f"{tmp_path}/curated",
                    database,
                    f"SELECT sum(revenue) FROM {database}.orders",
                ],
                spark,
            )
            == 0
        )
        assert command(f"reopen @nowhere {database}") == 2
    assert "8.0" in capsys.readouterr().out


def test_query_prints_results_or_writes_parquet(
    spark, command, sample_dir, tmp_path, capsys
):
    assert command(f"query sales.category_monthly_summary {sample_dir}") == 0
    title, header, *rows = capsys.readouterr().out.strip().split("\n")
    assert len(rows) == category_monthly_summary(spark, sample_dir).count() > 50
    assert (
        command(f"query profiling.preview_orders {sample_dir} --output @preview") == 0
    )
    preview_df = spark.read.parquet(f"{tmp_path}/preview")
    assert (
        preview_df.count() == 5
        and preview_df.exceptAll(
            spark.read.parquet(f"{sample_dir}/raw_orders.parquet")
        ).isEmpty()
    )


def test_usage_errors_exit_with_code_2(spark, command, tmp_path):
    create_orders_df(spark, [make_order()]).drop("_source_file").write.parquet(
        f"{tmp_path}/unaudited"
    )
    assert command("append @unaudited @raw") == 2
    assert command("ingest @landing @landing") == 2
    assert command("transform @nowhere @validated") == 2
    with pytest.raises(SystemExit, match="2"):
        command("ingest @landing")
