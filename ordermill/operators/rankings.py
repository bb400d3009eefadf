"""Revenue rankings. Totals are compared in whole cents, and ties are broken by key with nulls last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    least,
    lit,
    row_number,
    try_divide,
)

from ordermill.functions.numbers import to_cents
from ordermill.operators.joins import null_safe_join
from ordermill.operators.ordering import (
    with_row_numbers_by_grouping,
    with_row_numbers,
    with_running_totals,
)
from ordermill.operators.summaries import (
    CATEGORY_MONTH_KEYS,
    CUSTOMER_MONTH_KEYS,
    category_summary,
    aggregate_revenue,
)

_LARGEST_ORDERS_SQL = """
    WITH largest AS (
        SELECT order_id, customer_id, category, revenue
        FROM IDENTIFIER(:orders)
        ORDER BY revenue DESC, order_id NULLS LAST, customer_id NULLS LAST, category NULLS LAST
        LIMIT :how_many
    )
    SELECT row_number() OVER (
               ORDER BY revenue DESC, order_id NULLS LAST, customer_id NULLS LAST, category NULLS LAST
           ) AS place, *
    FROM largest
"""


def largest_orders(spark: SparkSession, table: str, top_n: int = 10) -> DataFrame:
    """Return the top order rows by revenue from a catalog table or view. Each task keeps only its local top N."""
    return spark.sql(_LARGEST_ORDERS_SQL, args={"orders": table, "how_many": top_n})


def rank_customer_months(orders: DataFrame) -> DataFrame:
    """Rank customer-months by revenue, adding the rank as ``place``."""
    return with_row_numbers(
        aggregate_revenue(orders, *CUSTOMER_MONTH_KEYS),
        _revenue_sort_keys(*CUSTOMER_MONTH_KEYS),
    )


def rank_category_months(orders: DataFrame) -> DataFrame:
    """Rank category-months by revenue, both overall (``place``) and within each month (``place_in_month``)."""
    summary = category_summary(orders).drop("avg_unit_price")
    return with_row_numbers_by_grouping(
        summary,
        _revenue_sort_keys(*CATEGORY_MONTH_KEYS),
        place=[],
        place_in_month=["order_month"],
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Return each customer's lifetime revenue rank (``place``) and the cumulative revenue share at that rank."""
    ranked = with_running_totals(
        aggregate_revenue(orders, "customer_id"),
        _revenue_sort_keys("customer_id"),
        {"place": lit(1), "earned": col("total_revenue")},
    )
    share = least(try_divide("earned", "earned_total"), lit(1.0))
    return ranked.select(
        "customer_id", "total_revenue", "place", share.alias("cumulative_share")
    )


def top_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue for each category-month, with their share of its revenue.

    Spark applies the limit within each task before the window shuffle, so even a category with
    many products sends only a few rows to the task that ranks it.
    """
    products = aggregate_revenue(orders, *CATEGORY_MONTH_KEYS, "product_id")
    rank = row_number().over(
        Window.partitionBy(*CATEGORY_MONTH_KEYS).orderBy(
            *_revenue_sort_keys("product_id")
        )
    )
    top_ranked = products.withColumn("place", rank).filter(col("place") <= top_n)
    totals = products.groupBy(*CATEGORY_MONTH_KEYS).agg(
        F.sum("total_revenue").alias("month_revenue")
    )
    return null_safe_join(top_ranked, totals, CATEGORY_MONTH_KEYS).select(
        *CATEGORY_MONTH_KEYS,
        "place",
        "product_id",
        "total_revenue",
        try_divide("total_revenue", "month_revenue").alias("revenue_share"),
    )


def _revenue_sort_keys(*keys: str) -> list[Column]:
    return [to_cents(col("total_revenue")).desc(), *map(asc_nulls_last, keys)]
