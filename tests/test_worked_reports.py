"""Tests for reports on small synthetic order datasets with hand-computed expected values."""

from __future__ import annotations

import datetime as dt

from ordermill.operators import categories, loads, prices, summaries, versions
from ordermill.operators.cleaning import count_rows_by_drop_reason, prepare_orders
from ordermill.operators.duplicates import find_duplicate_clusters
from ordermill.quality.history import compute_failure_trend
from ordermill.quality.learned_bounds import validate_against_bounds, learn_bounds
from ordermill.quality.screening import compare_rejections, find_unexpected_values
from ordermill.quality.suites import FULL_SUITE
from ordermill.schema import TEXT_ORDER_SCHEMA
from tests.support import (
    NAN,
    assert_same_rows,
    parse_utc,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    create_sales_df,
    table,
)

PRICE_SCHEMA = "category string, unit_price double"
LATER_INGEST_METADATA = {
    "_ingested_at": parse_utc("2025-04-01"),
    "_source_file": "later.csv",
}


def test_price_outliers_differ_from_lower_median_by_more_than_4x(spark):
    prices_by_product = {
        "known": [1.99, 2.0, 8.0, 9.0, 32.0, 40.0],
        "rare": [1.0, 1.0, 1.0, 99.0],
    }
    orders_df = table(
        spark,
        "product_id string, unit_price double",
        [
            (product_id, price)
            for product_id in prices_by_product
            for price in prices_by_product[product_id]
        ],
    )
    assert_same_rows(
        prices.find_price_outliers(orders_df),
        [("known", 1.99, 8.0, 0.24875), ("known", 40.0, 8.0, 5.0)],
    )


def test_price_drift_equals_kolmogorov_smirnov_statistic(spark):
    history_df = table(
        spark,
        PRICE_SCHEMA,
        [(None, 1.0), (None, 2.0), (None, 2.0), (None, 4.0), ("gone", 1.0)],
    )
    batch_df = table(
        spark, PRICE_SCHEMA, [(None, 2.0), (None, 3.0), (None, 3.0), ("new", 1.0)]
    )
    expected = [
        (None, 4, 3, 0.8, 0.75, 3 / 4 - 1 / 3),
        ("gone", 1, 0, 0.2, 0.0, None),
        ("new", 0, 1, 0.0, 0.25, None),
    ]
    assert_same_rows(prices.compute_price_drift(history_df, batch_df), expected)


def test_subtotals_count_distinct_orders_and_customers_at_each_grain(spark):
    rows = [
        ("1", "a", "2025-01-01", 1.0),
        ("1", "a", "2025-01-02", 2.0, None),
        ("2", "a", "2025-02-01", 4.0),
        ("3", "b", "?", 8.0),
    ]
    assert_same_rows(
        summaries.compute_subtotals(create_sales_df(spark, *rows)).drop("grain"),
        [
            *[(2025, "2025-01", "FOOD", 1.0, 1, 1), (2025, "2025-01", None, 2.0, 1, 1)],
            *[(2025, "2025-02", "FOOD", 4.0, 1, 1), (None, None, "FOOD", 8.0, 1, 1)],
            *[
                (2025, "2025-01", None, 3.0, 1, 1),
                (2025, "2025-02", None, 4.0, 1, 1),
                (None, None, None, 8.0, 1, 1),
            ],
            *[(2025, None, None, 7.0, 2, 1), (None, None, None, 8.0, 1, 1)],
            (None, None, None, 15.0, 3, 2),
        ],
    )


def test_growth_uses_calendar_months_across_gaps_and_year_boundaries(spark):
    revenue_by_date = {
        "2024-01-31": 2.0,
        "2024-12-01": 4.0,
        "2025-01-01": 6.0,
        "2025-03-01": 1.0,
        None: 9.0,
    }
    growth_df = summaries.compute_category_growth(
        create_sales_df(spark, *(("1", "a", *sale) for sale in revenue_by_date.items()))
    )
    assert_same_rows(
        growth_df.drop("category"),
        [
            ("2024-01", 2.0, None, None, 2.0),
            ("2024-12", 4.0, None, None, 6.0),
            ("2025-01", 6.0, 1.5, 3.0, 6.0),
            ("2025-03", 1.0, None, None, 7.0),
        ],
    )


def test_lineage_attributes_monthly_revenue_to_source_files(spark):
    rows = [make_order(category=None)] * 3 + [
        make_order(category=None, **LATER_INGEST_METADATA)
    ]
    lineage_df = summaries.compute_source_lineage(
        prepare_orders(create_orders_df(spark, rows), keep=list(LATER_INGEST_METADATA))
    )
    expected = [
        ("landing/web/a.csv", 3, 30.0, 0.75, parse_utc("2025-03-15T06:00")),
        ("later.csv", 1, 10.0, 0.25, parse_utc("2025-04-01")),
    ]
    assert_same_rows(lineage_df, [(None, "2025-03", *row) for row in expected])


def test_cohort_retention_groups_customers_by_first_non_null_month(spark):
    purchases = [
        ("a", "2024-12-01"),
        ("a", "2024-12-02"),
        ("b", "2024-12-31"),
        ("a", "2025-02-01"),
        ("c", None),
        ("c", "2025-02-01"),
    ]
    cohorts_df = summaries.compute_cohort_retention(
        create_sales_df(spark, *(("1", *purchase, 1.0) for purchase in purchases))
    )
    assert_same_rows(
        cohorts_df,
        [
            ("2024-12", 0, 2, 2, 1.0, 3.0),
            ("2024-12", 2, 1, 2, 0.5, 1.0),
            ("2025-02", 0, 1, 1, 1.0, 1.0),
        ],
    )


def test_arrival_lag_up_to_one_day_is_on_time(spark):
    dates = ["2025-03-16", "2025-03-15", "2025-03-14", "2025-03-13", "n/a"]
    rows = [make_order(order_date=date) for date in dates] + [
        make_order(order_date=None, _source_file="loose.csv")
    ]
    expected = [("landing/web", 5, 1, 1, 2, 1, 2, 2), ("", 1, 1, 0, 0, 0, None, None)]
    assert_same_rows(
        loads.compute_arrival_lags(create_orders_df(spark, rows)), expected
    )


def test_load_volume_is_anomalous_only_above_double_or_below_half_of_prior_week(spark):
    row_counts_by_day = {1: 2, 8: 4, 15: 9, 22: 4, 29: 2}
    rows = [
        make_order(_ingested_at=parse_utc(f"2025-03-{day:02}T23:59"))
        for day, count in row_counts_by_day.items()
        for _ in range(count)
    ]
    status_by_date = dict(
        collect_sorted_rows(
            loads.detect_load_anomalies(create_orders_df(spark, rows), weeks=1),
            "load_day",
            "verdict",
        )
    )
    assert [status_by_date.pop(dt.date(2025, 3, day)) for day in row_counts_by_day] == [
        "unknown",
        "normal",
        "spike",
        "dip",
        "normal",
    ]
    assert list(status_by_date.values()) == ["missing"] * 24


def test_failure_trend_deduplicates_rules_per_run_keeping_worst_result(spark):
    outcome_type = (
        "struct<rule_kind string, column_name string, bad_rows long, passed boolean>"
    )
    schema = f"run_id long, run_at timestamp, outcomes array<{outcome_type}>"
    outcomes = [[(0, True), (3, False)], [(None, True)], [(None, None)], []]
    runs = [
        (
            run_id,
            parse_utc("2025-01-31T23:30"),
            [("unique", None, *entry) for entry in entries],
        )
        for run_id, entries in enumerate(outcomes)
    ]
    assert collect_sorted_rows(compute_failure_trend(table(spark, schema, runs))) == [
        ("2025-01", "unique", None, 2, 1, 0.5, 3)
    ]


def test_learned_bounds_are_inclusive_and_use_observed_values(spark):
    schema = f"{PRICE_SCHEMA}, quantity int"
    history_df = table(
        spark,
        schema,
        [(None, float(n), 1) for n in range(1, 102)] + [("rare", 1.0, 1)] * 29,
    )
    batch_df = table(
        spark,
        schema,
        [
            (None, 1.9, 1),
            (None, 2.0, 1),
            (None, 100.0, 1),
            (None, 100.1, 2),
            ("rare", 0.0, 0),
        ],
    )
    expected = [
        (None, "quantity", 101, 1.0, 1.0, 4, 1),
        (None, "unit_price", 101, 2.0, 100.0, 4, 2),
    ]
    assert_same_rows(
        validate_against_bounds(batch_df, learn_bounds(history_df)), expected
    )


def test_boundary_values_and_nulls_are_not_violations(spark):
    rows = [
        make_order(
            quantity=10_000, unit_price=0.01, order_date="2025-13-45", category=" Toys "
        ),
        make_order(quantity=None, unit_price=None, order_date=None, category=None),
        make_order(
            quantity=10_001,
            unit_price=NAN,
            order_date="",
            category="toys\t",
            _source_file="b.csv",
        ),
        make_order(unit_price=NAN, _source_file="a.csv"),
    ]
    assert_same_rows(
        find_unexpected_values(create_orders_df(spark, rows), FULL_SUITE),
        [
            ("quantity", None, 10_001.0, 1, "b.csv"),
            ("unit_price", None, NAN, 2, "a.csv"),
            ("order_date", "", None, 1, "b.csv"),
            ("category", "toys\t", None, 1, "b.csv"),
        ],
    )


def test_quality_gates_and_cleaning_reject_different_rows(spark):
    rows = [
        make_order("good"),
        make_order("twice"),
        make_order("twice"),
        make_order("1", order_date=None),
        make_order("2", quantity=None),
    ]
    rows += [make_order("3", product_id=None), make_order(None), make_order(None)]
    counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            compare_rejections(create_orders_df(spark, rows))
        )
    }
    assert len(counts) == 8
    assert {flags: count for flags, count in counts.items() if count} == {
        (False, False, False): 1,
        (True, False, False): 2,
        (False, True, False): 1,
        (False, False, True): 1,
        (False, True, True): 1,
        (True, True, True): 2,
    }


def test_dropped_rows_are_counted_by_first_drop_reason(spark):
    quantity_price_pairs = [
        (None, "x"),
        ("2 pcs", None),
        ("0.9", "1"),
        ("1", None),
        ("1", "NaN"),
        ("1", "0"),
        ("1", "1"),
        (" 2.7", ".5"),
    ]
    rows = [
        make_order(quantity=quantity, unit_price=price)
        for quantity, price in quantity_price_pairs
    ]
    rows += [make_order(None, quantity="x", unit_price="x")] * 2
    drop_counts_df = count_rows_by_drop_reason(
        create_orders_df(spark, rows, TEXT_ORDER_SCHEMA)
    ).select("step_no", "row_count", "row_share")
    assert_same_rows(
        drop_counts_df,
        [(1, 2, 0.2), *((step, 1, 0.1) for step in range(2, 8)), (8, 2, 0.2)],
    )


def test_category_suggestions_match_within_edit_distance_two_and_break_ties_by_name(
    spark,
):
    rows = [
        make_order(category=name)
        for name in (
            "fod",
            " FOD",
            "foos",
            "boos",
            "toxx",
            "txxx",
            "food",
            None,
            "booos",
            "fooks",
        )
    ]
    assert_same_rows(
        categories.suggest_categories(create_orders_df(spark, rows)),
        [
            *[
                ("FOD", 2, "FOOD", 1),
                ("FOOS", 1, "FOOD", 1),
                ("TOXX", 1, "TOYS", 2),
                ("TXXX", 1, None, None),
            ],
            *[
                ("BOOS", 1, "BOOKS", 1),
                ("BOOOS", 1, "BOOKS", 1),
                ("FOOKS", 1, "BOOKS", 1),
            ],
        ],
    )
    tied_df = categories.suggest_categories(
        create_orders_df(spark, [make_order(category="ax")]), ["AC", "AB"]
    )
    assert collect_sorted_rows(tied_df) == [("AX", 1, "AB", 1)]


def test_category_conflict_requires_multiple_normalized_categories(spark):
    categories_by_product = {
        "split": ["toys", "toys", "food", "Food ", "books", None],
        "whole": ["food", "FOOD", None],
        None: ["a", "b"],
    }
    rows = [
        make_order(product_id=product_id, category=name)
        for product_id, names in categories_by_product.items()
        for name in names
    ]
    assert collect_sorted_rows(
        categories.find_category_conflicts(create_orders_df(spark, rows))
    ) == [("split", 3, 5, "FOOD", 3)]


DUPLICATE_ORDERS = [
    *[make_order("plain")] * 2,
    make_order("changed", category=None),
    make_order("changed", quantity=3, order_date="2025-04-01", **LATER_INGEST_METADATA),
    make_order("single"),
    *[make_order(None)] * 2,
]


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    first_ingested_at = parse_utc("2025-03-15T06:00")
    last_ingested_at = LATER_INGEST_METADATA["_ingested_at"]
    expected = [
        ("changed", 2, 2, 2, first_ingested_at, last_ingested_at),
        ("plain", 2, 1, 1, first_ingested_at, first_ingested_at),
    ]
    assert (
        collect_sorted_rows(
            versions.find_duplicate_orders(create_orders_df(spark, DUPLICATE_ORDERS))
        )
        == expected
    )


def test_corrections_list_changed_columns_and_ignore_unchanged_duplicates(spark):
    corrections_df = versions.find_corrections(
        create_orders_df(
            spark, [*DUPLICATE_ORDERS, make_order("plain", **LATER_INGEST_METADATA)]
        )
    )
    changed_columns = ["order_date", "quantity", "category"]
    assert collect_sorted_rows(corrections_df) == [
        (
            "changed",
            2,
            changed_columns,
            "landing/web/a.csv",
            "later.csv",
            LATER_INGEST_METADATA["_ingested_at"],
        )
    ]


def test_superseded_and_duplicate_rows_overstate_revenue_in_their_order_month(spark):
    expected = [("2025-03", 40.0, 20.0, 20.0, 2), ("2025-04", 15.0, 15.0, 0.0, 0)]
    assert_same_rows(
        versions.compute_revenue_overstatement(
            create_orders_df(spark, DUPLICATE_ORDERS)
        ),
        expected,
    )


def test_duplicate_clusters_link_transitively_through_corrections_but_not_null_dates(
    spark,
):
    rows = [
        make_order("B"),
        make_order("C"),
        make_order("C", quantity=3),
        make_order("A", quantity=3),
        *[make_order("alone", quantity=9)] * 2,
    ]
    rows += [make_order("X", order_date=None), make_order("Y", order_date=None)]
    assert collect_sorted_rows(
        find_duplicate_clusters(create_orders_df(spark, rows))
    ) == [(order_id, "A", 3) for order_id in "ABC"]
