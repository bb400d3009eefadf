"""Anomaly detection for new orders, based on product and customer history.

Amounts are compared on a log scale, so a tenfold increase counts equally for cheap and expensive products.
Sparse product and customer profiles are smoothed toward the global statistics, which are also the cold-start fallback.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    var_pop,
)

from ordermill.functions.rows import alias_columns
from ordermill.operators.joins import Lookup
from ordermill.schema import KNOWN_CATEGORIES, ORDER_COLUMNS
from ordermill.session import run_concurrently

_DECILE_RANGE = 2 * NormalDist().inv_cdf(0.9)
_QUANTILE_ACCURACY = 200
# Variance floor, so a change of about 10% in a historically constant amount is not flagged.
_MIN_VARIANCE = 0.1**2


def score_orders(
    history: DataFrame, orders: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score prepared ``orders`` against prepared ``history``, in standard deviations.

    Price and category are scored against the product profile, spend against the customer profile,
    and quantity against both. ``anomaly_score`` is the maximum of the four scores, ``main_signal``
    names the top signal, and ``is_anomaly`` flags scores above ``threshold``.
    """
    global_profile = history.agg(
        *(
            _compute_log_moments(name).alias(name)
            for name in ("unit_price", "quantity", "revenue")
        )
    )
    product_profiles = history.groupBy("product_id").agg(
        _compute_robust_log_moments("unit_price").alias("product_price"),
        _compute_log_moments("quantity").alias("product_quantity"),
        array(*(count_if(col("category") == name) for name in KNOWN_CATEGORIES)).alias(
            "category_rows"
        ),
    )
    customer_profiles = history.groupBy("customer_id").agg(
        _compute_log_moments("quantity").alias("customer_quantity"),
        _compute_log_moments("revenue").alias("customer_revenue"),
    )
    global_stats, product_lookup, customer_lookup = run_concurrently(
        history.sparkSession,
        [
            global_profile.first,
            lambda: Lookup(product_profiles, ["product_id"]),
            lambda: Lookup(customer_profiles, ["customer_id"]),
        ],
    )
    product_moments, customer_moments = (
        _smooth_moments(name, global_stats.quantity)
        for name in ("product_quantity", "customer_quantity")
    )
    # Customer effects (wholesale vs. retail) and product effects (rolls vs. sofas) are additive on the log scale.
    expected_log_quantity = (
        product_moments[0] + customer_moments[0] - lit(global_stats.quantity.mean)
    )
    scores = {
        "price": _z_score(
            "unit_price", *_smooth_moments("product_price", global_stats.unit_price)
        ),
        "quantity": _z_score(
            "quantity",
            expected_log_quantity,
            greatest(product_moments[1], customer_moments[1]),
        ),
        "spend": _z_score(
            "revenue", *_smooth_moments("customer_revenue", global_stats.revenue)
        ),
        "category": _category_anomaly_score(),
    }
    with_profiles = customer_lookup.join_onto(
        product_lookup.join_onto(orders, "left"), "left", keys_from=orders
    )
    scored = with_profiles.select(
        *ORDER_COLUMNS,
        *alias_columns({f"{signal}_score": score for signal, score in scores.items()}),
    )
    top_signal = greatest(
        *(
            struct(*alias_columns({"score": col(f"{signal}_score"), "signal": signal}))
            for signal in scores
        )
    )
    return scored.withColumns(
        {
            "anomaly_score": top_signal.score,
            "main_signal": top_signal.signal,
            "is_anomaly": top_signal.score > threshold,
        }
    )


def _compute_log_moments(amount_col: str) -> Column:
    return struct(
        *alias_columns(
            {
                "rows": count("*"),
                "mean": avg(log(amount_col)),
                "variance": var_pop(log(amount_col)),
            }
        )
    )


def _compute_robust_log_moments(amount_col: str) -> Column:
    """Estimate log mean and variance from the 10th, 50th and 90th percentiles, for robustness to data entry errors."""
    deciles = percentile_approx(log(amount_col), [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    variance = ((deciles[2] - deciles[0]) / _DECILE_RANGE) ** 2
    return struct(
        *alias_columns({"rows": count("*"), "mean": deciles[1], "variance": variance})
    )


def _smooth_moments(profile_col: str, global_moments: Row) -> tuple[Column, Column]:
    """Return a profile's mean and variance, smoothed with the global moments as one pseudo-observation."""

    def smooth(moment: str) -> Column:
        observed = col(profile_col)
        prior = lit(global_moments[moment]).cast("double")
        return coalesce(
            (observed.rows * observed[moment] + prior) / (observed.rows + 1), prior
        )

    return smooth("mean"), smooth("variance")


def _z_score(amount_col: str, mean: Column, variance: Column) -> Column:
    """Return the absolute z-score of the log amount, or 0 if there is no history."""
    return coalesce(
        F.abs(log(amount_col) - mean) / sqrt(greatest(variance, lit(_MIN_VARIANCE))),
        lit(0.0),
    )


def _category_anomaly_score() -> Column:
    """Convert the category's frequency relative to the mode into the z-score with the same relative normal density."""
    position = array_position(lit(list(KNOWN_CATEGORIES)), col("category")).cast("int")
    rarity = (array_max("category_rows") + 1) / (get("category_rows", position - 1) + 1)
    return coalesce(sqrt(2 * log(rarity)), lit(0.0))
