"""Tests for model quality on held-out orders and for handling of edge cases and empty input."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ordermill.functions.text import normalize_text
from ordermill.models.anomalies import score_orders
from ordermill.models.category_labels import predict_categories
from ordermill.models.forecast import forecast_rows
from ordermill.models.recommendations import recommend
from ordermill.models.repeat_purchase import predict_purchase_probability
from ordermill.models.segments import segment_customers
from ordermill.operators.cleaning import (
    filter_dated_orders,
    prepare_orders,
    filter_valid_rows,
)
from ordermill.queries import predictions
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import delta_orders, history, raw_orders
from ordermill.schema import KNOWN_CATEGORIES
from tests.support import (
    assert_same_rows,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    fetch_sql_rows,
    table,
)

PAST_PERSONAL_ORDERS_SQL = (
    f"{sql.HISTORY} WHERE order_day < '2026-03-01' AND {sql.IS_IDENTIFIED_CUSTOMER}"
)


def test_category_prediction_is_accurate_on_held_out_orders(spark, sample_dir):
    labelled_df = filter_valid_rows(raw_orders(spark, sample_dir)).withColumn(
        "truth", normalize_text(col("category"))
    )
    is_held_out = col("order_date").startswith("2026-02")
    orders_df = labelled_df.where(col("truth").isin(*KNOWN_CATEGORIES)).withColumn(
        "category", when(~is_held_out, col("category"))
    )
    predicted_pdf = predict_categories(orders_df).toPandas()
    assert (
        len(predicted_pdf) > 1000
        and (predicted_pdf.predicted_category == predicted_pdf.truth).mean() > 0.98
    )


def test_category_prediction_uses_price_for_unseen_products_and_labels_for_known_products(
    spark,
):
    cheap_orders = [make_order(category="food", product_id="P", unit_price=1.0)] * 20
    expensive_orders = [
        make_order(category="toys", product_id="Q", unit_price=900.0)
    ] * 5
    unlabelled_orders = [
        make_order("unseen", product_id="R", unit_price=850.0),
        make_order("known", product_id="Q", unit_price=1.0),
    ]
    unlabelled_orders = [row | {"category": None} for row in unlabelled_orders]
    predicted_df = predict_categories(
        create_orders_df(spark, cheap_orders + expensive_orders + unlabelled_orders)
    )
    assert collect_sorted_rows(predicted_df, "order_id", "predicted_category") == [
        ("known", "TOYS"),
        ("unseen", "TOYS"),
    ]
    assert predict_categories(create_orders_df(spark, unlabelled_orders)).isEmpty()


def test_every_unlabelled_row_gets_a_prediction(spark, tables_dir):
    predicted = collect_sorted_rows(
        predictions.predict_missing_category(spark, tables_dir)
    )
    unlabelled_sql = (
        f"raw_orders WHERE {sql.IS_CLEAN} AND coalesce({sql.BAD_CATEGORY}, true)"
    )
    expected = fetch_sql_rows(
        tables_dir,
        f"SELECT order_id, product_id, unit_price, category FROM {unlabelled_sql}",
    )
    assert_same_rows([row[:4] for row in predicted], expected)
    assert all(
        label in KNOWN_CATEGORIES and 0 < confidence <= 1
        for *_, label, confidence in predicted
    )


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, tables_dir, sample_dir
):
    forecast_pdf = predictions.forecast_category_orders(spark, tables_dir).toPandas()
    expected_sql = f"""
        SELECT name, day::DATE,
               (SELECT count(*) FROM {sql.HISTORY} WHERE category = name AND dayofweek(order_day) = dayofweek(day)
                                                     AND order_day BETWEEN '2025-01-01' AND '2026-02-28')
             / (SELECT count(*) FROM range(DATE '2025-01-01', DATE '2026-03-01', INTERVAL 1 DAY) past(earlier)
                WHERE dayofweek(earlier) = dayofweek(day)),
               (SELECT count(*) FROM {sql.DELIVERY} WHERE category = name AND order_day = day)
        FROM (SELECT unnest([{sql.CATEGORY_LIST}]) AS name, day
              FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) march(day))
    """
    assert_same_rows(
        forecast_pdf.drop(columns="forecast_rows").values.tolist(),
        fetch_sql_rows(tables_dir, expected_sql),
    )
    assert forecast_pdf.forecast_rows.between(0, math.inf, inclusive="left").all()
    if tables_dir == sample_dir:
        errors = (
            forecast_pdf[["forecast_rows", "baseline_rows"]]
            .sub(forecast_pdf.actual_rows, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_rows <= 1.1 * errors.baseline_rows


def test_forecast_is_robust_to_single_day_spike(spark):
    days = [dt.date(2025, 1, 6) + dt.timedelta(days=offset) for offset in range(56)]
    rows = [("FOOD", day, 900 if day == days[7] else 100) for day in days]
    monday = dt.date(2025, 3, 3)
    forecast_df = forecast_rows(
        table(spark, "category string, order_day date, rows long", rows),
        monday,
        monday,
        ["FOOD"],
    )
    assert_same_rows(forecast_df, [("FOOD", monday, 100.0, 200.0)])


def test_segments_have_low_within_cluster_variance(spark, tables_dir, sample_dir):
    customers_pdf = predictions.customer_segments(spark, tables_dir).toPandas()
    expected_sql = f"""SELECT customer_id, DATE '2026-03-01' - max(order_day), count(DISTINCT order_id), sum(revenue)
                   FROM {PAST_PERSONAL_ORDERS_SQL} GROUP BY 1"""
    assert_same_rows(
        customers_pdf.drop(columns="segment").values.tolist(),
        fetch_sql_rows(tables_dir, expected_sql),
    )
    assert customers_pdf.segment.between(0, 4).all()
    if tables_dir == sample_dir:
        log_features = np.log1p(
            customers_pdf[["recency_days", "order_count", "total_revenue"]].to_numpy()
        )
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        segments = customers_pdf.segment.to_numpy()
        assert set(segments) == set(range(5))
        centroids = np.array(
            [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        assert (
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.95
        assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.35 * (
            scaled_features**2
        ).sum()


def test_identical_customers_can_be_segmented_and_scored(spark):
    orders_df = filter_dated_orders(
        prepare_orders(
            create_orders_df(
                spark, [make_order(customer_id=customer) for customer in "ABC"]
            )
        )
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segment_customers(orders_df, dt.date(2025, 4, 1)), "segment"
                )
            )
        )
        == 1
    )
    assert (
        collect_sorted_rows(
            predict_purchase_probability(orders_df, dt.date(2025, 6, 1), 30),
            "purchase_chance",
        )
        == [(0.2,)] * 3
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_purchase_probabilities_outperform_recency_and_constant_baselines(
    spark, tables_dir, sample_dir
):
    scores_pdf = predictions.repeat_purchase_scores(spark, tables_dir).toPandas()
    expected_sql = f"""
        SELECT customer_id, max(order_day),
               customer_id IN (SELECT customer_id FROM {sql.DELIVERY} WHERE order_month = '2026-03')
        FROM {PAST_PERSONAL_ORDERS_SQL} GROUP BY 1
    """
    assert_same_rows(
        scores_pdf.drop(columns="purchase_chance").values.tolist(),
        fetch_sql_rows(tables_dir, expected_sql),
    )
    assert scores_pdf.purchase_chance.between(0, 1).all()
    if tables_dir == sample_dir:
        probabilities = scores_pdf.purchase_chance
        labels = scores_pdf.ordered_again
        assert compute_roc_auc(probabilities, labels) > compute_roc_auc(
            scores_pdf.last_order_date, labels
        )
        assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, tables_dir, sample_dir
):
    purchases_sql = (
        "SELECT DISTINCT customer_id, product_id FROM {} WHERE "
        + sql.IS_IDENTIFIED_CUSTOMER
    )
    past_purchases, held_out_purchases = (
        set(fetch_sql_rows(tables_dir, purchases_sql.format(source)))
        for source in (sql.HISTORY, sql.DELIVERY)
    )
    buyer_counts = Counter(product for _, product in past_purchases)
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations_by_customer = {customer: [] for customer, _ in past_purchases}
    for customer, *recommendation in collect_sorted_rows(
        predictions.recommend_products(spark, tables_dir)
    ):
        recommendations_by_customer[customer].append(recommendation)

    hits = baseline_hits = 0
    for customer, recommendations in recommendations_by_customer.items():
        candidates = [
            product
            for product in products_by_popularity
            if (customer, product) not in past_purchases
        ]
        ranks, products, scores, hit_flags = (
            zip(*recommendations) if recommendations else ((),) * 4
        )
        assert ranks == tuple(range(1, min(5, len(candidates)) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(set(products) & set(candidates)) == len(recommendations)
        assert hit_flags == tuple(
            (customer, product) in held_out_purchases for product in products
        )
        hits += sum(hit_flags)
        baseline_hits += sum(
            (customer, product) in held_out_purchases for product in candidates[:5]
        )
    if tables_dir == sample_dir:
        assert hits > 1.3 * baseline_hits


@pytest.mark.parametrize("max_products_per_task", [3, 100])
def test_recommendations_rank_co_purchases_first_and_fall_back_to_best_sellers(
    spark, max_products_per_task
):
    purchases = {f"cook{i}": ["pan", "lid"] for i in range(4)} | {
        f"fan{i}": ["hit"] for i in range(5)
    }
    purchases |= {"newcomer": ["pan"], "wholesaler": ["pan", "w1", "w2", "w3", "w4"]}
    rows = [
        make_order(customer_id=customer, product_id=item)
        for customer, items in purchases.items()
        for item in items
    ]
    recommendations_df = recommend(
        create_orders_df(spark, rows), 2, 0.1, max_products_per_task
    )
    for customer in ("newcomer", "wholesaler"):
        actual_df = recommendations_df.where(col("customer_id") == customer).drop(
            "customer_id"
        )
        assert_same_rows(actual_df, [(1, "lid", 4 / 22 + 4 / 11), (2, "hit", 5 / 11)])


def test_recommendations_are_independent_of_task_size(spark, sample_dir):
    orders_df = history(spark, sample_dir)
    assert collect_sorted_rows(
        recommend(orders_df, max_products_per_task=10)
    ) == collect_sorted_rows(recommend(orders_df))


def test_valid_orders_are_scored_and_anomaly_rate_is_low(spark, tables_dir, sample_dir):
    scores_pdf = predictions.order_anomaly_scores(spark, tables_dir).toPandas()
    is_invalid_sql = f"{sql.NULL_KEY} OR {sql.BAD_QUANTITY} OR {sql.BAD_PRICE} OR {sql.BAD_DATE} OR {sql.BAD_CATEGORY}"
    expected_sql = f"""SELECT order_id FROM delta_orders
                   QUALIFY {sql.IS_CLEAN} AND NOT coalesce({sql.IS_DUPLICATE_ID} OR {is_invalid_sql}, false)"""
    assert_same_rows(
        scores_pdf[["order_id"]].values.tolist(),
        fetch_sql_rows(tables_dir, expected_sql),
    )
    assert scores_pdf.anomaly_score.between(0, math.inf, inclusive="left").all()
    if tables_dir == sample_dir:
        assert scores_pdf.is_anomaly.mean() < 0.02


@pytest.mark.parametrize(
    ("column", "factor", "signal"),
    [("unit_price", 10, "price"), ("quantity", 200, "quantity")],
)
def test_injected_outliers_are_flagged(spark, sample_dir, column, factor, signal):
    # Simulate data entry errors by scaling the price or quantity of every order in the incremental batch.
    outliers_df = prepare_orders(
        delta_orders(spark, sample_dir).withColumn(column, col(column) * factor)
    )
    scores_pdf = score_orders(history(spark, sample_dir), outliers_df).toPandas()
    assert (scores_pdf.is_anomaly & (scores_pdf.main_signal == signal)).mean() > 0.9
