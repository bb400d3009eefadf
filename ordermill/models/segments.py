"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from ordermill.sources.scratch import materialize_with_metrics

_RFM_COLUMNS = ("recency_days", "order_count", "total_revenue")
# A smaller standard deviation is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def compute_customer_rfm(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value from orders before ``as_of``."""
    return (
        orders.filter(col("order_day") < as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_day")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def segment_customers(
    orders: DataFrame, as_of: dt.date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` to the ``compute_customer_rfm`` output, clustering on standardized log features."""
    customers, metrics = materialize_with_metrics(
        compute_customer_rfm(orders, as_of),
        customers=count("*"),
        **{f"mean_{name}": avg(log1p(name)) for name in _RFM_COLUMNS},
        **{f"spread_{name}": stddev_pop(log1p(name)) for name in _RFM_COLUMNS},
    )
    if metrics["customers"] == 0:
        return customers.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean = metrics[f"mean_{name}"]
        stddev = metrics[f"spread_{name}"]
        return (log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)

    features = customers.withColumn(
        "point", array_to_vector(array(*map(standardize, _RFM_COLUMNS)))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    )
    return k_means.fit(features).transform(features).drop("point")
