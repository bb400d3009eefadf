"""Approximate aggregations using fixed-size sketches. Only sketches are shuffled, never input rows.

Each scan task builds its own sketches. They are merged in two stages, first within a salt bucket and
then across buckets, so that no single task has to merge a sketch from every scan task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from ordermill.functions.dates import to_utc_month
from ordermill.functions.rows import explode_records
from ordermill.functions.text import column_named
from ordermill.schema import BIGINT, STRING, struct_of

REACH_SKETCH_SCHEMA = struct_of(
    category=STRING, order_month=STRING, row_count=BIGINT, customers=BinaryType()
)

# 2**14 entries give both theta and HyperLogLog sketches a standard error of about 0.8%.
_SKETCH_LG_K = 14
# At this size, the quantile rank error is below 0.0004 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_SALT_BUCKETS = 512


def estimate_monthly_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimated distinct orders, customers and products per month of loading.

    A theta sketch depends only on the set of values, so repeats and row order cannot move the estimate.
    """
    metric_columns = {
        "approx_orders": "order_id",
        "approx_customers": "customer_id",
        "approx_products": "product_id",
    }
    partial_sketches = _group_by_salted_key(
        raw.withColumn("load_month", to_utc_month(col("_ingested_at"))), "load_month"
    ).agg(
        count("*").alias("rows"),
        *(
            theta_sketch_agg(_hash_for_sketch(column), _SKETCH_LG_K).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    return partial_sketches.groupBy("load_month").agg(
        F.sum("rows").alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_LG_K)).alias(name)
            for name in metric_columns
        ),
    )


def build_reach_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers, at most 16 KB in size, for each category and month."""
    return (
        orders.filter(col("order_month").isNotNull())
        .groupBy("category", "order_month")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(_hash_for_sketch("customer_id"), _SKETCH_LG_K).alias(
                "customers"
            ),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per category for each month, each year and 'all'."""
    periods = array("order_month", substring("order_month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period_name", explode(periods))
        .groupBy("category", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def _group_by_salted_key(df: DataFrame, key: str) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % _SALT_BUCKETS).groupBy(
        key, "lane"
    )


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that empty strings, which sketches would otherwise skip, are counted."""
    return when(col(column).isNotNull(), xxhash64(column))


def estimate_revenue_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of revenue per order row for each category."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch = kll_sketch_agg_double("revenue", _QUANTILE_SKETCH_SIZE)
    partial_sketches = _group_by_salted_key(orders, "category").agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    merged = call_function(
        "kll_merge_agg_double", col("sketch"), lit(_QUANTILE_SKETCH_SIZE)
    )
    category_quantiles = partial_sketches.groupBy("category").agg(
        F.sum("rows").alias("row_count"),
        kll_sketch_get_quantile_double(merged, lit(probabilities)).alias("quantiles"),
    )
    quantile_records = (
        {
            "percent_point": percentile,
            "row_count": col("row_count"),
            "revenue_quantile": col("quantiles")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return category_quantiles.select("category", explode_records(quantile_records))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find values whose relative frequency in a column exceeds ``support``; none below half of it is returned.

    A frequent-items sketch with m entries has a count error of at most 3.5/m of the rows. It is sized to keep
    the error within a quarter of ``support``, and the reporting threshold is three quarters of ``support``.
    """
    values = df.select(
        explode_records(
            {"column_name": name, "value": column_named(name).cast("string")}
            for name in columns
        )
    ).filter(col("value").isNotNull())
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(14 / support)
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(max_items_tracked)
    )
    partial_sketches = _group_by_salted_key(values, "column_name").agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_values = partial_sketches.groupBy("column_name").agg(
        call_function("approx_top_k_estimate", merged, lit(top_k)).alias("top"),
        F.sum("rows").alias("column_rows"),
    )
    candidates = top_values.select(
        "column_name", inline("top").alias("key_value", "approx_rows"), "column_rows"
    )
    return candidates.filter(col("approx_rows") >= 0.75 * support * col("column_rows"))
