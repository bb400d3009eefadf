"""Repeat purchase propensity model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from ordermill.sources.scratch import materialize_with_metrics

# Time constants, in days, for the exponentially decayed counts of purchase days.
_DECAY_DAYS = (30, 120)


def predict_purchase_probability(
    orders: DataFrame, as_of: dt.date, horizon_days: int
) -> DataFrame:
    """Return each customer's ``last_order_date`` and probability of ordering within the horizon (``purchase_chance``).

    A logistic regression is trained on the ``horizon_days`` before ``as_of``: features are computed at
    the start of that window, and the label is whether the customer ordered during it. Orders dated
    ``as_of`` or later are excluded.
    """
    training_cutoff = as_of - dt.timedelta(days=horizon_days)
    purchase_days = (
        orders.filter(col("order_day") < as_of)
        .select("customer_id", "order_day")
        .distinct()
    )
    is_existing_customer = col("first_order_date") < training_cutoff
    has_repurchased = col("last_order_date") >= training_cutoff
    customers, example_counts = materialize_with_metrics(
        purchase_days.groupBy("customer_id").agg(
            F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("last_order_date"),
            _build_purchase_features(training_cutoff).alias("habits_then"),
            _build_purchase_features(as_of).alias("habits_now"),
        ),
        total=count_if(is_existing_customer),
        returned=count_if(is_existing_customer & has_repurchased),
    )
    if example_counts["returned"] in (0, example_counts["total"]):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = lit(
            (example_counts["returned"] + 1) / (example_counts["total"] + 2)
        )
    else:
        training_data = customers.filter(is_existing_customer).select(
            array_to_vector(col("habits_then")).alias("features"),
            has_repurchased.cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4).fit(
            training_data
        )
        # Score with a column expression to stay in codegen and avoid shipping the model to the executors.
        terms = (
            col("habits_now")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return customers.select(
        "customer_id", "last_order_date", probability.alias("purchase_chance")
    )


def _build_purchase_features(cutoff: dt.date) -> Column:
    """Aggregate a customer's purchase days before ``cutoff`` into recency, tenure, and raw and decayed frequency."""
    age_days = when(col("order_day") < cutoff, datediff(lit(cutoff), "order_day"))
    decayed_counts = (F.sum(exp(-age_days / decay_days)) for decay_days in _DECAY_DAYS)
    return array(
        *map(
            log1p, (F.min(age_days), F.max(age_days), count(age_days), *decayed_counts)
        )
    )
