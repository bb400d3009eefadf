"""Helpers for building rows from columns and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Convert a mapping of columns or literals to a list of columns aliased by their keys."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a Spark generator that explodes each input row into one row per record."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but avoid re-evaluating expensive expressions.

    Predicate pushdown inlines an expression into every filter pushed past it. A generator blocks that pushdown.
    """
    computed_df = df.withColumn(
        "_once", explode(array(struct(*alias_columns(columns))))
    )
    return computed_df.withColumns({name: col("_once")[name] for name in columns}).drop(
        "_once"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Grouping the result can replace an outer join."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
