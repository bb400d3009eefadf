"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re

import pytest

from ordermill.quality.evaluation import count_violations
from ordermill.quality.suites import BASIC_SUITE, FULL_SUITE
from ordermill.queries import (
    cleaning,
    estimates,
    predictions,
    profiling,
    repeats,
    sales,
)
from ordermill.queries.inputs import raw_orders
from ordermill.session import overriding
from tests.support import LARGE_DATA_CONF


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with overriding(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]


def test_cleaning_pushes_down_filters_and_prunes_unused_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(sales.customer_monthly_summary(spark, sample_dir))
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(unit_price,0.0)" in plan
    assert get_scanned_columns(plan) == [
        [
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "quantity",
            "unit_price",
        ]
    ]


def test_row_rules_share_one_scan_and_uniqueness_reads_only_its_column(
    spark, sample_dir, plan_of
):
    raw_df = raw_orders(spark, sample_dir)
    basic_plan = plan_of(count_violations(raw_df, BASIC_SUITE))
    assert (
        len(get_scanned_columns(basic_plan)) == 1
        and "hashpartitioning" not in basic_plan
    )
    assert get_scanned_columns(plan_of(count_violations(raw_df, FULL_SUITE)))[1:] == [
        ["order_id"]
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_text_orders,
        cleaning.repair_order_dates,
        profiling.landing_header_drift,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Pandas", plan_of(query(spark, sample_dir)))


def test_latest_versions_use_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(repeats.latest_order_versions(spark, sample_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_top_n_queries_apply_limit_per_partition(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(sales.top_orders_sql(spark, sample_dir))
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(sales.top_products_per_category(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [sales.customers_by_revenue, sales.customer_revenue_concentration]
)
def test_global_rankings_avoid_single_partition(
    spark, as_if_large, sample_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan_of(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_distinct_profile,
        estimates.approx_revenue_quantiles,
        estimates.approx_frequent_keys,
    ],
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "Coalesce" not in plan and plan.count("Exchange") == 2


def test_large_lookups_avoid_broadcast_without_extra_scans(spark, sample_dir, plan_of):
    small_plan = plan_of(predictions.order_anomaly_scores(spark, sample_dir))
    with overriding(spark, LARGE_DATA_CONF):
        large_plan = plan_of(predictions.order_anomaly_scores(spark, sample_dir))
    assert "Broadcast" not in large_plan and len(
        get_scanned_columns(large_plan)
    ) == len(get_scanned_columns(small_plan))
