"""Forecasting daily order volume per category."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    dayofweek,
    explode,
    lit,
    sqrt,
    try_divide,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.schema import KNOWN_CATEGORIES
from ordermill.sources.scratch import materialize_with_metrics

# Days above or below their weekday's median by more than this factor are outliers (promotions or closures).
_UNUSUAL_DAY_FACTOR = 2.0
# Weight, in days, of the prior that shrinks each month's seasonal factor toward 1.
_SEASON_PRIOR_DAYS = 15


def count_daily_rows(
    orders: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    categories: Sequence[str] = KNOWN_CATEGORIES,
) -> DataFrame:
    """Count dated order ``rows`` per category and ``order_day`` in the inclusive date range, filling gaps with 0."""
    in_scope = col("order_day").between(start_date, end_date) & col("category").isin(
        list(categories)
    )
    order_rows = orders.filter(in_scope).select(
        "category", "order_day", lit(1).alias("rows")
    )
    date_spine = _build_date_spine(
        orders.sparkSession, start_date, end_date, categories
    )
    return (
        union_by_name(order_rows, date_spine)
        .groupBy("category", "order_day")
        .agg(sum_or_zero("rows").alias("rows"))
    )


def forecast_rows(
    history: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    categories: Sequence[str] = KNOWN_CATEGORIES,
) -> DataFrame:
    """Forecast daily volume for a date range from the output of ``count_daily_rows``.

    ``forecast_rows`` is the overall weekday mean excluding outliers, times the monthly seasonal factor,
    times the category's share. ``baseline_rows`` is the category's plain weekday mean. Pooling categories
    reduces variance for the small ones. The broadcast tables are keyed by weekday, month or listed
    category, so their size is independent of the number of orders.
    """
    weekday = dayofweek("order_day").alias("weekday")
    month = F.month("order_day").alias("month")
    history, metrics = materialize_with_metrics(
        history.select("*", weekday, month), rows=sum_or_zero("rows")
    )

    inlier_days = _drop_outlier_days(
        history.groupBy("order_day", "weekday", "month").agg(
            F.sum("rows").alias("rows")
        )
    )
    weekday_levels = inlier_days.groupBy("weekday").agg(avg("rows").alias("level"))
    ratios = inlier_days.withColumn(
        "ratio", try_divide("rows", avg("rows").over(Window.partitionBy("weekday")))
    )
    seasonal_factors = ratios.groupBy("month").agg(
        (
            (F.sum("ratio") + _SEASON_PRIOR_DAYS)
            / (count("ratio") + _SEASON_PRIOR_DAYS)
        ).alias("season")
    )
    category_weekday_stats = history.groupBy("category", "weekday").agg(
        avg("rows").alias("baseline_rows"),
        (
            F.sum(F.sum("rows")).over(Window.partitionBy("category"))
            / max(metrics["rows"], 1)
        ).alias("share"),
    )
    forecast_days = (
        _build_date_spine(history.sparkSession, start_date, end_date, categories)
        .select("*", weekday, month)
        .join(broadcast(weekday_levels), "weekday", "left")
        .join(broadcast(seasonal_factors), "month", "left")
        .join(broadcast(category_weekday_stats), ["category", "weekday"], "left")
        .fillna({"level": 0.0, "season": 1.0, "share": 0.0, "baseline_rows": 0.0})
    )
    forecast = col("level") * col("season") * col("share")
    return forecast_days.select(
        "category", "order_day", forecast.alias("forecast_rows"), "baseline_rows"
    )


def _drop_outlier_days(daily_counts: DataFrame) -> DataFrame:
    row_count = col("rows")
    median = F.median(row_count).over(Window.partitionBy("weekday"))
    is_near_median = row_count.between(
        median / _UNUSUAL_DAY_FACTOR, median * _UNUSUAL_DAY_FACTOR
    )
    # Small counts are noisy, so always keep days within three Poisson standard deviations of the median.
    is_within_noise = F.abs(row_count - median) <= 3 * sqrt(median + 1)
    return daily_counts.withColumn(
        "is_ordinary", is_near_median | is_within_noise
    ).filter("is_ordinary")


def _build_date_spine(
    spark: SparkSession,
    start_date: dt.date,
    end_date: dt.date,
    categories: Sequence[str],
) -> DataFrame:
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        explode(lit(list(categories))).alias("category"),
        date_add(lit(start_date), col("id").cast("int")).alias("order_day"),
    )
