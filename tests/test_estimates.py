"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from ordermill.operators.sketches import (
    find_frequent_values,
    estimate_monthly_distinct_counts,
)
from ordermill.queries import estimates
from ordermill.queries import sql_fragments as sql
from ordermill.queries.validation import VALIDATE_RAW_BASIC_SQL, sampled_violation_rates
from ordermill.schema import ID_COLUMNS
from ordermill.session import overriding
from tests.support import parse_utc, collect_sorted_rows, fetch_sql_rows


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_monthly_distinct_counts(spark, tables_dir):
    exact_rows = fetch_sql_rows(
        tables_dir,
        f"""SELECT strftime({sql.utc_day("_ingested_at")}, '%Y-%m'), count(*), count(DISTINCT order_id),
                   count(DISTINCT customer_id), count(DISTINCT product_id)
            FROM raw_orders GROUP BY 1 ORDER BY 1""",
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_distinct_profile(spark, tables_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_close_count, actual[2:], expected[2:])
        )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    raw_df = spark.range(200_000, numPartitions=1).select(
        col("id").cast("string").alias("order_id"),
        lit("").alias("customer_id"),
        lit(None).cast("string").alias("product_id"),
        lit(parse_utc("2025-01-01")).alias("_ingested_at"),
    )
    baseline, with_duplicates = (
        estimate_monthly_distinct_counts(df).first()[2:]
        for df in (raw_df, raw_df.union(raw_df).repartition(7))
    )
    assert (
        baseline == with_duplicates
        and is_close_count(baseline[0], 200_000)
        and baseline[1:] == (1, 0)
    )


def test_revenue_quantiles(spark, tables_dir):
    sorted_revenues_sql = (
        f"SELECT category, list(revenue ORDER BY revenue) FROM {sql.HISTORY} GROUP BY 1"
    )
    revenues_by_category = dict(fetch_sql_rows(tables_dir, sorted_revenues_sql))
    actual = collect_sorted_rows(estimates.approx_revenue_quantiles(spark, tables_dir))
    assert len(actual) == 6 * len(revenues_by_category)
    for category, percent, row_count, quantile in actual:
        revenues = revenues_by_category[category]
        assert row_count == len(revenues) and quantile in revenues
        assert (
            bisect_left(revenues, quantile) <= (percent / 100 + 0.002) * row_count + 1
        )
        assert (
            bisect_right(revenues, quantile) >= (percent / 100 - 0.002) * row_count - 1
        )


def test_frequent_keys(spark, tables_dir):
    actual = collect_sorted_rows(estimates.approx_frequent_keys(spark, tables_dir))
    for column in ID_COLUMNS:
        exact_counts = dict(
            fetch_sql_rows(
                tables_dir,
                f"SELECT {column}, count({column}) FROM raw_orders GROUP BY 1",
            )
        )
        total = sum(exact_counts.values())
        approx_counts = {
            value: (count, column_total)
            for name, value, count, column_total in actual
            if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count > 0.002 * total
        } <= approx_counts.keys()
        for value, (count, column_total) in approx_counts.items():
            assert (
                column_total == total
                and abs(count - exact_counts[value])
                <= 0.001 * total
                <= exact_counts[value]
            )


def test_finds_value_just_above_frequency_threshold_in_high_cardinality_column(spark):
    row_id = col("id")
    key = (
        when(row_id % 490 == 0, "")
        .when(row_id % 1100 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    assert collect_sorted_rows(
        find_frequent_values(spark.range(500_000).select(key.alias("key")), ["key"]),
        "key_value",
    ) == [("",)]


def test_customer_reach(spark, tables_dir):
    exact_rows = fetch_sql_rows(
        tables_dir,
        f"""SELECT category, period_name, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, unnest([order_month, left(order_month, 4), 'all']) AS period_name FROM {sql.HISTORY})
            WHERE order_month IS NOT NULL GROUP BY ALL""",
    )
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_customer_reach(spark, tables_dir)
        )
    }
    assert approx_counts.keys() == {row[:3] for row in exact_rows}
    assert all(is_close_count(approx_counts[row[:3]], row[3]) for row in exact_rows)


def test_sampled_violation_rates_are_within_tolerance_and_deterministic(
    spark, tables_dir
):
    exact_counts = {
        name: (violations, total)
        for name, violations, _, total, _ in fetch_sql_rows(
            tables_dir, VALIDATE_RAW_BASIC_SQL
        )
    }
    actual = collect_sorted_rows(sampled_violation_rates(spark, tables_dir))
    assert len(actual) == 3
    for name, sample_size, _, rate in actual:
        violations, total = exact_counts[name]
        assert abs(sample_size - total / 10) <= 2 * math.sqrt(total)
        if sample_size:
            assert (
                abs(rate - violations / total)
                <= 5 * math.sqrt(violations / total / sample_size) + 3 / sample_size
            )
        else:
            assert rate is None
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert collect_sorted_rows(sampled_violation_rates(spark, tables_dir)) == actual
