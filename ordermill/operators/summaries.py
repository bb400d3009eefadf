"""Monthly summaries of enriched orders. Null keys form their own groups, so no revenue is lost.

Duplicate rows of an order each contribute revenue but count as one order. Distinct counts are exact and
tolerate customer or category skew: Spark partitions by order id before the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lag,
    lit,
    struct,
    try_divide,
)

from ordermill.functions.dates import to_month_index, extract_year
from ordermill.functions.rows import explode_records, union_by_name
from ordermill.operators.joins import has_hot_key, lookup_join
from ordermill.sources.scratch import materialize

CATEGORY_MONTH_KEYS = ("category", "order_month")
CUSTOMER_MONTH_KEYS = ("customer_id", "order_month")

_ROLLUP_COLUMNS = ("order_year", "order_month", "category")
_GRAINS = ["category", "month", "year", "total"]


def aggregate_revenue(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_revenue`` grouped by ``keys``."""
    return orders.groupBy(*keys).agg(F.sum("revenue").alias("total_revenue"))


def customer_summary(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, order count and quantity per customer and month."""
    return orders.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
    )


def summarize_stored_orders_by_customer(orders: DataFrame) -> DataFrame:
    """Compute ``customer_summary``, shuffling each order once instead of twice. ``orders`` should be cheap to rescan.

    Each non-skewed customer-month is aggregated in one task. Only hot keys are partitioned by order id first.
    """
    is_hot_key = has_hot_key(orders, ["customer_id"])
    non_skewed_orders = orders.filter(~is_hot_key).repartition(*CUSTOMER_MONTH_KEYS)
    return customer_summary(non_skewed_orders).unionByName(
        customer_summary(orders.filter(is_hot_key))
    )


def category_summary(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, order count and mean unit price (not weighted by quantity) per category and month."""
    # Separate rows let amounts be aggregated map-side instead of being shuffled with every order id.
    id_record = {"order_id": col("order_id"), "revenue": None, "unit_price": None}
    amount_record = {
        "order_id": None,
        "revenue": col("revenue"),
        "unit_price": col("unit_price"),
    }
    exploded = orders.select(
        *CATEGORY_MONTH_KEYS, explode_records([id_record, amount_record])
    )
    return exploded.groupBy(*CATEGORY_MONTH_KEYS).agg(
        F.sum("revenue").alias("total_revenue"),
        count_distinct("order_id").alias("order_count"),
        avg("unit_price").alias("avg_unit_price"),
    )


def compute_subtotals(orders: DataFrame) -> DataFrame:
    """Roll up revenue, order count and customer count by category and month, by month, by year and overall.

    ``grain`` distinguishes rollup nulls from nulls in the data. Counts are exact at every grain.
    """
    count_columns = {"order_count": "order_id", "customer_count": "customer_id"}
    by_order, by_customer = (
        _count_first_occurrences(orders, key) for key in count_columns.values()
    )
    rollup_level = bit_count(grouping_id())

    def count_at_grain(key: str) -> Column:
        return array(*(F.sum(col(key)[index]) for index in range(len(_GRAINS))))[
            rollup_level
        ]

    totals = (
        union_by_name(by_order, by_customer.drop("total_revenue"))
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            lit(_GRAINS)[rollup_level].alias("grain"),
            F.sum("total_revenue").alias("total_revenue"),
            *(count_at_grain(key).alias(name) for name, key in count_columns.items()),
        )
    )
    return totals.select("grain", *_ROLLUP_COLUMNS, "total_revenue", *count_columns)


def _count_first_occurrences(orders: DataFrame, key: str) -> DataFrame:
    """Return revenue per category and month, plus an array named ``key`` counting first-seen ids at each grain.

    Unlike distinct counts, these are additive, so rows need not be duplicated for each grain. A window
    partition has one row per category and month in which the id occurs, so it is never larger than the report.
    """
    previous_period = lag(struct("order_month", "order_year")).over(
        Window.partitionBy(key).orderBy("order_month")
    )
    occurrences = aggregate_revenue(orders, key, *_ROLLUP_COLUMNS).withColumn(
        "earlier", previous_period
    )
    is_first = col("earlier").isNull()
    first_in_period_flags = [
        is_first | ~col("earlier")[name].eqNullSafe(col(name))
        for name in ("order_month", "order_year")
    ]
    return occurrences.groupBy(*_ROLLUP_COLUMNS).agg(
        F.sum("total_revenue").alias("total_revenue"),
        array(
            count("*"), *map(count_if, first_in_period_flags), count_if(is_first)
        ).alias(key),
    )


def compute_category_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and year-to-date revenue per category.

    The window frames are based on calendar months, so a missing month gives a null ratio.
    """
    month = col("order_month")
    monthly = aggregate_revenue(
        orders.filter(month.isNotNull()), *CATEGORY_MONTH_KEYS
    ).withColumn("_month", to_month_index(month))
    month_window = Window.partitionBy("category").orderBy("_month")
    ytd_window = Window.partitionBy("category", extract_year(month)).orderBy("_month")
    revenue = F.sum("total_revenue")
    return monthly.select(
        *CATEGORY_MONTH_KEYS,
        "total_revenue",
        try_divide(
            "total_revenue", revenue.over(month_window.rangeBetween(-1, -1))
        ).alias("month_ratio"),
        try_divide(
            "total_revenue", revenue.over(month_window.rangeBetween(-12, -12))
        ).alias("year_ratio"),
        revenue.over(ytd_window).alias("year_to_date"),
    )


def compute_source_lineage(orders: DataFrame) -> DataFrame:
    """Compute each source file's contribution per category and month. ``orders`` must include the audit columns."""
    per_file = materialize(
        orders.groupBy(*CATEGORY_MONTH_KEYS, "_source_file").agg(
            count("*").alias("row_count"),
            F.sum("revenue").alias("file_revenue"),
            F.max("_ingested_at").alias("last_loaded"),
        )
    )
    totals = per_file.groupBy(*CATEGORY_MONTH_KEYS).agg(
        F.sum("file_revenue").alias("total_revenue")
    )
    return lookup_join(per_file, totals, CATEGORY_MONTH_KEYS).select(
        *CATEGORY_MONTH_KEYS,
        "_source_file",
        "row_count",
        "file_revenue",
        try_divide("file_revenue", "total_revenue").alias("revenue_share"),
        "last_loaded",
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by first order month.

    Orders are aggregated to customer-months first, so a window partition has at most one row per month.
    """
    month = col("order_month")
    cohort = col("cohort_month")
    activity = aggregate_revenue(
        orders.filter(month.isNotNull()), *CUSTOMER_MONTH_KEYS
    ).withColumn("cohort_month", F.min(month).over(Window.partitionBy("customer_id")))
    cohort_metrics = activity.groupBy(
        cohort, (to_month_index(month) - to_month_index(cohort)).alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return cohort_metrics.select(
        cohort,
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "total_revenue",
    )
