"""Fuzzy matching of misspelled categories and detection of conflicting category assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    levenshtein,
    lit,
    min_by,
    struct,
    when,
)

from ordermill.functions.rows import with_columns_once
from ordermill.functions.text import normalize_text
from ordermill.operators.cleaning import normalize_category
from ordermill.schema import KNOWN_CATEGORIES


def suggest_categories(
    orders: DataFrame,
    known_categories: Sequence[str] = KNOWN_CATEGORIES,
    max_edits: int = 2,
) -> DataFrame:
    """Suggest the closest known category for each unknown one. Those with no match within ``max_edits`` are likely new."""
    category_counts = (
        normalize_category(orders)
        .groupBy("category")
        .agg(count("*").alias("row_count"))
    )
    unknown_categories = category_counts.filter(
        ~col("category").isin(list(known_categories))
    )
    suggestions = unknown_categories.withColumn(
        "nearest", _nearest(col("category"), known_categories, max_edits)
    )
    return suggestions.select(
        "category", "row_count", "nearest.suggestion", "nearest.edit_distance"
    )


def correct_category_typos(
    orders: DataFrame,
    known_categories: Sequence[str] = KNOWN_CATEGORIES,
    max_edits: int = 1,
) -> DataFrame:
    """Replace misspelled categories with the closest known one within ``max_edits``. Leave other values unchanged."""
    best_match = col("_nearest")
    with_matches = with_columns_once(
        orders,
        {
            "_nearest": _nearest(
                normalize_text(col("category")), known_categories, max_edits
            )
        },
    )
    corrected = when(best_match.edit_distance > 0, best_match.suggestion).otherwise(
        col("category")
    )
    return with_matches.withColumn("category", corrected).drop("_nearest")


def _nearest(
    category: Column, known_categories: Sequence[str], max_edits: int
) -> Column:
    def build_candidate(name: str) -> Column:
        # With a threshold, levenshtein exits early and returns -1 once it is exceeded, regardless of string length.
        edit_distance = levenshtein(category, lit(name), max_edits)
        return when(
            edit_distance >= 0,
            struct(edit_distance.alias("edit_distance"), lit(name).alias("suggestion")),
        )

    return array_min(array(*map(build_candidate, known_categories)))


def find_category_conflicts(orders: DataFrame) -> DataFrame:
    """Find products assigned to multiple categories, along with each product's most frequent category."""
    categorized_orders = normalize_category(
        orders.dropna(subset=["product_id", "category"])
    )
    product_stats = (
        categorized_orders.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            count("*").alias("category_count"),
            F.sum("count").alias("row_count"),
            min_by("category", struct(-col("count"), "category")).alias(
                "main_category"
            ),
            (F.sum("count") - F.max("count")).alias("other_rows"),
        )
    )
    return product_stats.filter(col("category_count") > 1)
