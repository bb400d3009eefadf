"""Range rules with per-category bounds learned from historical data, instead of one fixed global range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ordermill.functions.rows import explode_records
from ordermill.operators.joins import lookup_join, null_safe_join
from ordermill.operators.ordering import exact_percentiles
from ordermill.schema import AMOUNT_COLUMNS, BIGINT, DOUBLE, STRING, struct_of

BOUNDS_SCHEMA = struct_of(
    category=STRING,
    column_name=STRING,
    training_rows=BIGINT,
    min_value=DOUBLE,
    max_value=DOUBLE,
)

_RULE_KEY = ("category", "column_name")


def learn_bounds(
    history: DataFrame, tail_percent: int = 1, min_rows: int = 30
) -> DataFrame:
    """Compute exact lower and upper percentile bounds per amount column for each category with enough clean rows."""
    percentiles = {"min_value": tail_percent, "max_value": 100 - tail_percent}
    bounds = exact_percentiles(
        _unpivot_amounts(history), _RULE_KEY, "value", percentiles
    )
    return bounds.withColumnRenamed("value_count", "training_rows").filter(
        col("training_rows") >= min_rows
    )


def validate_against_bounds(delivery: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return each learned rule with the number of delivery rows checked and the number out of bounds."""
    is_out_of_bounds = ~col("value").between(col("min_value"), col("max_value"))
    counts = (
        lookup_join(_unpivot_amounts(delivery), bounds, _RULE_KEY)
        .groupBy(*_RULE_KEY)
        .agg(
            count("*").alias("judged_rows"),
            count_if(is_out_of_bounds).alias("outside_rows"),
        )
    )
    return null_safe_join(bounds, counts, _RULE_KEY, "left").fillna(
        0, ["judged_rows", "outside_rows"]
    )


def _unpivot_amounts(orders: DataFrame) -> DataFrame:
    amounts = (
        {"column_name": name, "value": col(name).cast("double")}
        for name in AMOUNT_COLUMNS
    )
    return orders.select("category", explode_records(amounts))
