"""Category prediction for rows with a missing or unknown category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    zip_with,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import alias_columns
from ordermill.functions.text import normalize_text
from ordermill.operators.joins import lookup_join
from ordermill.schema import KNOWN_CATEGORIES
from ordermill.sources.scratch import materialize_with_metrics

_BANDS_PER_DOUBLING = 2


def predict_categories(
    orders: DataFrame, known_categories: Sequence[str] = KNOWN_CATEGORIES
) -> DataFrame:
    """Return the valid rows that lack a known category, with a ``predicted_category`` and its ``confidence``.

    Labels are counted at three levels: globally, per price band and per product. Each level's distribution
    is the prior for the next, weighted as one observation. Frequent products therefore rely on their own
    labels, while unseen products fall back to their price band. The result is empty if no rows are labelled.
    """
    labelled = orders.withColumns(
        {
            "label": normalize_text(col("category")),
            "price_band": floor(log2("unit_price") * _BANDS_PER_DOUBLING),
        }
    )
    is_known = col("label").isin(list(known_categories)).eqNullSafe(True)
    count_exprs = {
        f"votes_{index}": count_if(col("label") == name)
        for index, name in enumerate(known_categories)
    }
    label_counts, global_counts = materialize_with_metrics(
        labelled.filter(is_known)
        .groupBy("product_id", "price_band")
        .agg(*alias_columns(count_exprs)),
        **{count_col: sum_or_zero(count_col) for count_col in count_exprs},
    )
    total_count = sum(global_counts.values())
    prior = lit(
        [global_counts[count_col] / max(total_count, 1) for count_col in count_exprs]
    )
    predictions = labelled.filter(~is_known & lit(total_count > 0)).withColumn(
        "shares", prior
    )
    for level in ("price_band", "product_id"):
        level_counts = label_counts.groupBy(level).agg(
            array(*map(F.sum, count_exprs)).alias("votes")
        )
        with_counts = lookup_join(predictions, level_counts, [level], "left")
        predictions = with_counts.withColumn(
            "shares", _updated(col("shares"), col("votes"))
        ).drop("votes")
    confidence = array_max("shares")
    top_category = lit(list(known_categories))[
        array_position("shares", confidence).cast("int") - 1
    ]
    return predictions.select(
        *orders.columns,
        top_category.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def _updated(prior: Column, counts: Column) -> Column:
    total = aggregate(counts, lit(1.0), lambda acc, count: acc + count)
    return coalesce(
        zip_with(
            counts, prior, lambda count, probability: (count + probability) / total
        ),
        prior,
    )
