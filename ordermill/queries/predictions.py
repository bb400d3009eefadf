"""Queries that train models on the raw orders and evaluate them against the next batch where it provides actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ordermill.models.anomalies import score_orders
from ordermill.models.category_labels import predict_categories
from ordermill.models.forecast import count_daily_rows, forecast_rows
from ordermill.models.recommendations import recommend
from ordermill.models.repeat_purchase import predict_purchase_probability
from ordermill.models.segments import segment_customers
from ordermill.operators.cleaning import (
    filter_dated_orders,
    filter_known_customer_orders,
    prepare_orders,
    filter_valid_rows,
)
from ordermill.operators.joins import flag_matches
from ordermill.quality.screening import with_violation_reasons
from ordermill.quality.suites import BASIC_SUITE, FULL_SUITE
from ordermill.queries.inputs import delivery, delta_orders, history, raw_orders

# Inclusive date ranges for the training period and the prediction month.
HISTORY_PERIOD = (dt.date(2025, 1, 1), dt.date(2026, 2, 28))
NEXT_MONTH = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))


def predict_missing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a category for each valid row whose category is missing or unknown."""
    predictions_df = predict_categories(
        filter_valid_rows(raw_orders(spark, tables_dir))
    )
    return predictions_df.select(
        "order_id",
        "product_id",
        "unit_price",
        "category",
        "predicted_category",
        "confidence",
    )


def forecast_category_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast next month's daily row counts per category, with the weekday mean and actuals from the next batch."""
    history_df = count_daily_rows(
        filter_dated_orders(history(spark, tables_dir)), *HISTORY_PERIOD
    )
    actuals_df = count_daily_rows(
        filter_dated_orders(delivery(spark, tables_dir)), *NEXT_MONTH
    )
    comparison_df = forecast_rows(history_df, *NEXT_MONTH).join(
        actuals_df, ["category", "order_day"]
    )
    return comparison_df.withColumnsRenamed(
        {"order_day": "forecast_day", "rows": "actual_rows"}
    )


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        filter_dated_orders(filter_known_customer_orders(history(spark, tables_dir))),
        as_of=NEXT_MONTH[0],
    )


def repeat_purchase_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering next month and flag whether they did."""
    start_date, end_date = NEXT_MONTH
    history_df = filter_dated_orders(
        filter_known_customer_orders(history(spark, tables_dir))
    )
    scores_df = predict_purchase_probability(
        history_df, as_of=start_date, horizon_days=(end_date - start_date).days + 1
    )
    actuals_df = filter_dated_orders(delivery(spark, tables_dir)).filter(
        col("order_day").between(start_date, end_date)
    )
    return flag_matches(scores_df, actuals_df, ["customer_id"], "ordered_again")


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend five products each customer has not yet bought and flag those they bought later."""
    recommendations_df = recommend(
        filter_known_customer_orders(history(spark, tables_dir))
    )
    return flag_matches(
        recommendations_df,
        delivery(spark, tables_dir),
        ["customer_id", "product_id"],
        "bought_later",
    )


def order_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute anomaly scores for orders in the next batch that pass both validation suites."""
    flagged_df = with_violation_reasons(
        delta_orders(spark, tables_dir), {**FULL_SUITE, **BASIC_SUITE}
    )
    return score_orders(
        history(spark, tables_dir),
        prepare_orders(flagged_df.filter(size("reasons") == 0)),
    )
