"""Tests for profiling and ranking on small synthetic datasets with hand-computed expected values."""

from __future__ import annotations

import datetime as dt
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from ordermill.operators import profile, rankings
from ordermill.operators.csv_files import detect_header_drift, infer_column_types
from ordermill.plans.explore import explore, render_sections
from ordermill.sources.catalog import temporary_view
from ordermill.sources.storage import Storage
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    create_sales_df,
    table,
)

JANUARY, FEBRUARY = "2025-01-15", "2025-02-15"


def test_profile_columns_reports_types_and_null_counts(spark):
    df = table(spark, "`a.b` string, n double", [("", NAN), (None, None), (None, 0.0)])
    assert collect_sorted_rows(profile.profile_columns(df)) == [
        ("a.b", 1, "string", True, 3, 2),
        ("n", 2, "double", True, 3, 1),
    ]


def test_statistics_exclude_non_finite_values(spark):
    df = table(
        spark,
        "x double, y int",
        [(1.0, 7), (3.0, None), (5.0, None), (NAN, None), (-INF, None), (None, None)],
    )
    expected = [("x", 3, 2, 3.0, 2.0, 1.0, 5.0), ("y", 1, 0, 7.0, None, 7.0, 7.0)]
    assert_same_rows(profile.describe_numbers(df, ["x", "y"]), expected)


def test_null_and_empty_string_are_distinct_values(spark):
    df = table(
        spark, "a string, b int", [("", 1), (None, 1), (None, 1), ("x", 1), ("x", 2)]
    )
    assert collect_sorted_rows(profile.distinct_counts(df, ["a", "b"])) == [
        ("*", 4, 1),
        ("a", 3, 2),
        ("b", 2, 3),
    ]


def test_value_counts_break_ties_by_code_point_with_nulls_last(spark):
    df = table(spark, "v string", [[value] for value in (None, "b", "z", "B", "z")])
    assert list(map(tuple, profile.value_counts(df, "v").collect())) == [
        ("z", 2),
        ("B", 1),
        ("b", 1),
        (None, 1),
    ]
    assert_same_rows(
        profile.ranked_value_counts(df, "v"),
        [("z", 2, 1), ("B", 1, 2), ("b", 1, 3), (None, 1, 4)],
    )


def test_value_formats_preserve_digit_count_and_collapse_letters(spark):
    df = table(
        spark, "v string", [[value] for value in ("ORD12", "X34", "X34", "ord1", None)]
    )
    expected = [
        ("v", "A99", 3, 2, "ORD12"),
        ("v", "a9", 1, 1, "ord1"),
        ("v", None, 1, 0, None),
    ]
    assert_same_rows(profile.profile_value_formats(df, ["v"]), expected)


def test_overview_distinguishes_raw_date_strings_from_valid_dates(spark):
    category_by_date = {
        "": "food",
        "2024-02-29": "Food",
        "2025-01-31": None,
        "2025-02-29": None,
        None: "food",
    }
    orders_df = create_orders_df(
        spark,
        [
            make_order(order_date=date, category=category)
            for date, category in category_by_date.items()
        ],
    )
    expected = (5, 3, "", "2025-02-29", dt.date(2024, 2, 29), dt.date(2025, 1, 31))
    assert collect_sorted_rows(profile.orders_overview(orders_df)) == [expected]
    assert collect_sorted_rows(profile.orders_overview(orders_df.limit(0))) == [
        (0, 0, None, None, None, None)
    ]


@pytest.mark.parametrize(
    ("length", "expected"), [(0, (0, None, None, 0)), (10, (10, 0, 9, 45))]
)
def test_range_stats_report_count_min_max_and_sum(spark, length, expected):
    assert collect_sorted_rows(profile.compute_range_stats(spark, length)) == [expected]


def test_header_drift_compares_column_names_exactly(spark):
    files_df = table(
        spark,
        "n int, file_text string",
        enumerate(['\ufeff"a",b\r\n1,2', "\nb,a", "a, b,x,x", "\r\n"]),
    )
    expected = [
        (0, 2, [], [], "exact"),
        (1, 2, [], [], "reordered"),
        (2, 4, ["b"], [" b", "x", "x"], "changed"),
    ]
    assert collect_sorted_rows(detect_header_drift(files_df, ["a", "b"])) == [
        *expected,
        (3, 0, ["a", "b"], [], "empty"),
    ]


def test_infers_narrowest_type_for_each_column(spark):
    csv_text = "a,b,c,d,e,f\n2147483647,2147483648,1,2024-02-29,2025-02-29,\n -1 ,1,NaN,,2025-01-01"
    inferred_df = infer_column_types(table(spark, "file_text string", [[csv_text]]))
    expected = [
        (2, "int"),
        (2, "bigint"),
        (2, "double"),
        (1, "date"),
        (2, "string"),
        (0, "string"),
    ]
    assert collect_sorted_rows(inferred_df) == [
        (position, name, *count_and_type)
        for position, (name, count_and_type) in enumerate(zip("abcdef", expected), 1)
    ]


def test_top_orders_break_ties_by_id_and_respect_limit(spark):
    orders_df = create_sales_df(
        spark,
        ("B", "C", None, 5.0),
        ("A", "C", None, 5.0),
        ("Z", "C", None, 6.0, None),
        ("C", "C", None, 5.0),
    )
    with temporary_view(orders_df, "orders") as view_name:
        top_orders_df = rankings.largest_orders(spark, view_name, 3)
    assert collect_sorted_rows(top_orders_df, "place", "order_id", "revenue") == [
        (1, "Z", 6.0),
        (2, "A", 5.0),
        (3, "B", 5.0),
    ]


def test_customer_month_ranking_ties_on_revenue_rounded_to_cents(spark, as_if_large):
    orders_df = create_sales_df(
        spark,
        ("1", "b", JANUARY, 3.004),
        ("2", "a", None, 3.0),
        ("3", "a", JANUARY, 1.0),
        ("3", "a", JANUARY, 2.0),
    )
    ranked_df = rankings.rank_customer_months(orders_df).select(
        "customer_id", "order_month", "place"
    )
    assert_same_rows(
        ranked_df, [("a", "2025-01", 1), ("a", None, 2), ("b", "2025-01", 3)]
    )


def test_categories_are_ranked_overall_and_per_month(spark, as_if_large):
    rows = [
        (JANUARY, 9.0, "toys"),
        (FEBRUARY, 8.0, "toys"),
        (JANUARY, 7.0, None),
        (JANUARY, 7.0, "food"),
        ("?", 1.0, "toys"),
    ]
    ranked_df = rankings.rank_category_months(
        create_sales_df(spark, *(("1", "C", *row) for row in rows))
    )
    assert_same_rows(
        ranked_df.select("category", "order_month", "place", "place_in_month"),
        [
            ("TOYS", "2025-01", 1, 1),
            ("TOYS", "2025-02", 2, 1),
            ("FOOD", "2025-01", 3, 2),
            (None, "2025-01", 4, 3),
            ("TOYS", None, 5, 1),
        ],
    )


def test_revenue_concentration_reports_cumulative_share_by_rank(spark):
    orders_df = create_sales_df(
        spark,
        ("1", "c", None, 2.0),
        ("2", "b", JANUARY, 2.0),
        ("3", "a", JANUARY, 5.0),
        ("4", "a", FEBRUARY, 1.0),
    )
    assert_same_rows(
        rankings.revenue_concentration(orders_df),
        [("a", 6.0, 1, 0.6), ("b", 2.0, 2, 0.8), ("c", 2.0, 3, 1.0)],
    )


def test_top_product_revenue_share_is_relative_to_all_products(spark):
    rows = [(None, None, "p2", 3.0), (None, None, "p1", 3.0), (None, None, "p3", 4.0)]
    orders_df = table(
        spark,
        "category string, order_month string, product_id string, revenue double",
        rows,
    )
    assert_same_rows(
        rankings.top_products(orders_df, 2),
        [(None, None, 1, "p3", 4.0, 0.4), (None, None, 2, "p1", 3.0, 0.3)],
    )


def test_report_lists_every_category_in_order(spark):
    category_names = [f"kind {i:04}" for i in range(1200)]
    lines = list(
        render_sections(
            explore(
                create_orders_df(
                    spark,
                    [
                        make_order(category=name)
                        for name in [*category_names, category_names[-1]]
                    ],
                )
            )
        )
    )
    category_lines = lines[lines.index("Rows per category") + 2 : -1]
    assert [line.split("'")[1] for line in category_lines] == [
        category_names[-1],
        *category_names[:-1],
    ]


def test_report_and_rankings_do_not_require_spark_context_or_filesystem(spark):
    orders_df = create_sales_df(
        spark, ("1", "a", JANUARY, 1.0), ("2", "b", JANUARY, 2.0, "toys")
    )
    # Stub inheritable_thread_target too: its classic path needs a SparkContext, while Spark Connect uses its own.
    with (
        mock.patch.object(
            SparkSession, "sparkContext", mock.PropertyMock(side_effect=AttributeError)
        ),
        mock.patch(
            "ordermill.session.inheritable_thread_target", lambda _: lambda func: func
        ),
        mock.patch.object(Storage, "__init__", side_effect=AssertionError),
    ):
        assert "Overview" in list(render_sections(explore(orders_df)))
        assert collect_sorted_rows(
            rankings.rank_category_months(orders_df), "category", "place"
        ) == [("FOOD", 2), ("TOYS", 1)]
        assert collect_sorted_rows(
            rankings.revenue_concentration(orders_df), "customer_id", "place"
        ) == [("a", 2), ("b", 1)]
