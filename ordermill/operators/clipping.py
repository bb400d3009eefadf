"""Compute the typical price range of each category using iterative sigma clipping.

Clipping runs on a price histogram, which stays small when prices are whole cents. A category with at
most ``max_prices_per_task`` distinct prices runs all its iterations in a single task. Larger categories
use a distributed implementation, one iteration at a time. Both produce the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, sqrt, try_divide

from ordermill.functions.rows import union_by_name
from ordermill.operators.joins import Lookup
from ordermill.schema import BIGINT, DOUBLE, INT, STRING, struct_of
from ordermill.sources.scratch import materialize_with_metrics

PRICE_RANGE_SCHEMA = struct_of(
    category=STRING,
    row_count=BIGINT,
    kept_rows=BIGINT,
    round_count=INT,
    low_price=DOUBLE,
    high_price=DOUBLE,
    mean_price=DOUBLE,
)


def clip_prices(
    orders: DataFrame, num_stddevs: float = 3.0, max_prices_per_task: int = 1_000_000
) -> DataFrame:
    """Return price statistics per category after iteratively removing prices beyond ``num_stddevs`` of the mean."""
    if num_stddevs <= 1:
        raise ValueError("clipping at one deviation or less could remove every price")
    histogram, metrics = materialize_with_metrics(
        orders.groupBy("category", "unit_price").agg(count("*").alias("rows")),
        prices=count("*"),
    )
    if metrics["prices"] <= max_prices_per_task:
        return _clip_with_pandas(histogram, num_stddevs)
    cardinalities = histogram.groupBy("category").count()
    large_categories = Lookup(
        cardinalities.where(col("count") > max_prices_per_task).select("category"),
        ["category"],
    )
    price_ranges = _clip_with_pandas(
        large_categories.join_onto(histogram, "left_anti"), num_stddevs
    )
    if large_categories.is_empty:
        return price_ranges
    return price_ranges.unionByName(
        _clip_distributed(
            large_categories.join_onto(histogram, "left_semi"), num_stddevs
        )
    )


def _clip_with_pandas(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    def clip_category(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        prices = pdf["unit_price"].to_numpy()
        counts = pdf["rows"].to_numpy()
        row_count, iterations = counts.sum(), 0
        while len(prices) > 1:
            residuals = prices - np.average(prices, weights=counts)
            is_outlier = np.abs(residuals) > num_stddevs * np.sqrt(
                np.sum(counts * residuals**2) / (counts.sum() - 1)
            )
            if not is_outlier.any():
                break
            prices = prices[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1
        mean = np.average(prices, weights=counts)
        return pd.DataFrame(
            [
                (
                    *key,
                    row_count,
                    counts.sum(),
                    iterations,
                    prices.min(),
                    prices.max(),
                    mean,
                )
            ]
        )

    return histogram.groupBy("category").applyInPandas(
        clip_category, PRICE_RANGE_SCHEMA
    )


def _clip_distributed(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Clip across tasks. Retained prices form an interval, so each iteration needs only the previous statistics."""
    price = col("unit_price")
    frequency = col("rows")
    mean = col("mean_price")
    threshold = col("reach")
    bounds = [F.min(price).alias("low_price"), F.max(price).alias("high_price")]
    is_inlier = price.between(col("low_price"), col("high_price")) & (
        F.abs(price - mean) <= threshold
    )
    max_deviation = greatest(col("high_price") - mean, mean - col("low_price"))
    has_outliers = (col("low_price") < col("high_price")) & (max_deviation > threshold)

    def compute_stats(inliers: DataFrame) -> DataFrame:
        """Compute the mean, then the variance, to avoid catastrophic cancellation for large, similar prices."""
        means = inliers.groupBy("category", "row_count").agg(
            F.sum(frequency).alias("kept_rows"),
            (F.sum(frequency * price) / F.sum(frequency)).alias("mean_price"),
        )
        with_means = Lookup(means.drop("row_count"), ["category"]).join_onto(inliers)
        variance = try_divide(
            F.sum(frequency * (price - mean) ** 2), col("kept_rows") - 1
        )
        return with_means.groupBy(*means.columns).agg(
            *bounds, (num_stddevs * sqrt(variance)).alias("reach")
        )

    category_counts = histogram.groupBy("category").agg(
        F.sum(frequency).alias("row_count")
    )
    inliers = Lookup(category_counts, ["category"]).join_onto(histogram)
    converged = []
    while True:
        stats = Lookup(
            compute_stats(inliers), ["category"], unfinished=count_if(has_outliers)
        )
        converged.append(
            stats.table.where(~has_outliers).withColumn(
                "round_count", lit(len(converged))
            )
        )
        if not stats.measures["unfinished"]:
            return union_by_name(*converged).select(*PRICE_RANGE_SCHEMA.names)
        inliers = (
            stats.join_onto(histogram)
            .where(has_outliers & is_inlier)
            .select(*inliers.columns)
        )
