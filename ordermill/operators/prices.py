"""Detect price outliers and drift that fixed validation rules miss, using exact order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import exact_percentiles, with_running_totals
from ordermill.sources.scratch import materialize_with_metrics


def find_price_outliers(
    orders: DataFrame, factor: float = 4.0, min_rows: int = 5
) -> DataFrame:
    """Return the clean rows priced above or below their product's median by more than a factor of ``factor``."""
    price = col("unit_price")
    median = col("median_price")
    medians = exact_percentiles(
        orders, ["product_id"], "unit_price", {"median_price": 50}
    )
    baselines = medians.filter(col("value_count") >= min_rows).drop("value_count")
    outliers = lookup_join(orders, baselines, ["product_id"]).filter(
        ~price.between(median / factor, median * factor)
    )
    return outliers.withColumn("price_ratio", price / median)


def compute_price_drift(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Compute each category's share of rows in both datasets and the Kolmogorov-Smirnov distance of its prices."""
    sides = ("history", "delivery")
    history_prices, delivery_prices = (
        orders.select("category", "unit_price", lit(side).alias("side"))
        for side, orders in zip(sides, (history, delivery))
    )
    histogram = (
        history_prices.unionByName(delivery_prices)
        .groupBy("category", "unit_price")
        .agg(*(count_if(col("side") == side).alias(f"{side}_rows") for side in sides))
    )
    counts = {side: col(f"{side}_rows") for side in sides}
    cumulative = with_running_totals(histogram, ["unit_price"], counts, ["category"])
    cdf_diff = F.abs(
        try_divide("history", "history_total")
        - try_divide("delivery", "delivery_total")
    )
    category_stats, totals = materialize_with_metrics(
        cumulative.groupBy("category").agg(
            *(F.sum(count).alias(f"{side}_rows") for side, count in counts.items()),
            F.max(cdf_diff).alias("price_distance"),
        ),
        **{side: sum_or_zero(count) for side, count in counts.items()},
    )
    shares = (
        try_divide(count, lit(totals[side])).alias(f"{side}_share")
        for side, count in counts.items()
    )
    return category_stats.select(
        "category", *counts.values(), *shares, "price_distance"
    )
