"""Tests for cleaning, enrichment and monthly summaries against hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermill.operators.cleaning import clean_orders, prepare_orders, repair_dates
from ordermill.operators.summaries import category_summary, customer_summary
from ordermill.schema import ORDER_SCHEMA, TEXT_ORDER_SCHEMA
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    table,
)

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def test_drops_rows_with_null_ids_or_invalid_amounts(spark):
    invalid_overrides = [
        {name: None}
        for name in ("order_id", "customer_id", "product_id", "quantity", "unit_price")
    ]
    invalid_overrides += [
        {"quantity": 0},
        {"quantity": -2},
        *({"unit_price": price} for price in (0.0, -1.0, NAN, INF)),
    ]
    valid_orders = [
        make_order("", category=None),
        make_order("B", order_date=None),
        make_order("B", order_date=None),
    ]
    cleaned_df = clean_orders(
        create_orders_df(
            spark,
            [make_order(**overrides) for overrides in invalid_overrides] + valid_orders,
        )
    )
    assert collect_sorted_rows(cleaned_df, "order_id") == [("",), ("B",), ("B",)]


def test_cleaning_casts_strings_and_is_idempotent(spark):
    text_df = create_orders_df(
        spark,
        [make_order("007", quantity=" 3.9", unit_price=".5", category=" Books ")],
        TEXT_ORDER_SCHEMA,
    )
    cleaned_df = clean_orders(text_df)
    assert cleaned_df.schema == ORDER_SCHEMA
    assert collect_sorted_rows(cleaned_df) == [
        ("007", "CUST1", "PROD1", "2025-03-14", 3, 0.5, "BOOKS")
    ]
    assert_same_rows(clean_orders(cleaned_df), cleaned_df)


def test_inferred_types_are_accepted(spark):
    inferred_df = table(
        spark,
        "order_id int, customer_id string, product_id string, order_date date, quantity double,"
        " unit_price decimal(9, 2), category string",
        [
            (7, "C", "P", dt.date(2025, 3, 14), quantity, Decimal("1.50"), "toys")
            for quantity in (2.9, 1e12, NAN)
        ],
    )
    assert collect_sorted_rows(prepare_orders(inferred_df)) == [
        ("7", "C", "P", "2025-03-14", 2, 1.5, "TOYS", 3.0, "2025-03", 2025)
    ]


def test_row_with_invalid_date_is_kept_with_null_month(spark):
    prepared_df = prepare_orders(
        create_orders_df(
            spark, [make_order(order_date="2025-02-30", quantity=3, unit_price=2.5)]
        )
    )
    assert collect_sorted_rows(
        prepared_df, "order_date", "revenue", "order_month", "order_year"
    ) == [("2025-02-30", 7.5, None, None)]


def test_duplicate_order_adds_revenue_twice_but_counts_once(spark):
    rows = [make_order("A", quantity=10, unit_price=1.0)] * 2
    rows += [
        make_order("B", quantity=1, unit_price=7.0, category="FOOD "),
        make_order("C", order_date="n/a", category=None),
    ]
    orders_df = prepare_orders(create_orders_df(spark, rows))
    assert_same_rows(
        customer_summary(orders_df),
        [("CUST1", "2025-03", 27.0, 2, 21), ("CUST1", None, 10.0, 1, 2)],
    )
    assert_same_rows(
        category_summary(orders_df),
        [("FOOD", "2025-03", 27.0, 2, 3.0), (None, None, 10.0, 1, 5.0)],
    )


def test_repairs_only_valid_dates_in_known_formats(spark):
    expected = [
        (" 2025-04-03 ", "yyyy-MM-dd", "2025-04-03"),
        ("20250403", "yyyyMMdd", "2025-04-03"),
        ("2025/04/03", "yyyy/MM/dd", "2025-04-03"),
        ("04/03/2025", "MM/dd/yyyy", "2025-04-03"),
        ("03.04.2025", "dd.MM.yyyy", "2025-04-03"),
        ("03x04x2025", "unreadable", None),
        ("13/01/2025", "unreadable", None),
        ("31.04.2025", "unreadable", None),
        ("  ", "missing", None),
        (None, "missing", None),
    ]
    repaired_df = repair_dates(
        create_orders_df(
            spark, [make_order(order_date=text) for text, _, _ in expected]
        )
    )
    assert_same_rows(
        repaired_df.select("order_date", "date_form", "repaired_date"), expected
    )
