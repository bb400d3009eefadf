"""Exact data profiling for any DataFrame.

Counts for all columns are computed in a single pass. When grouping is needed, each column is grouped
separately: a columnar scan reads only that column, which is far cheaper than unpivoting the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    stddev_samp,
    try_sum,
    when,
)

from ordermill.functions.dates import parse_day
from ordermill.functions.numbers import finite_or_null, sum_or_zero
from ordermill.functions.rows import explode_records, union_by_name
from ordermill.functions.text import column_named, value_shape
from ordermill.operators.ordering import with_row_numbers


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, type, nullability, row count and null count."""
    return df.agg(
        explode_records(
            {
                "column_name": field.name,
                "ordinal": ordinal,
                "data_type": field.dataType.simpleString(),
                "is_nullable": field.nullable,
                "row_count": count("*"),
                "null_count": count_if(column_named(field.name).isNull()),
            }
            for ordinal, field in enumerate(df.schema, 1)
        )
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min and max. NaN and infinities are only counted."""

    def build_stats(name: str) -> dict[str, object]:
        value = column_named(name).cast("double")
        finite = finite_or_null(value)
        return {
            "column_name": name,
            "value_count": count(finite),
            "non_finite_count": count(value) - count(finite),
            "mean_value": avg(finite),
            "stddev_value": stddev_samp(finite),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
        }

    return df.agg(explode_records(map(build_stats, columns)))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact distinct counts for each column and for their combination ('*'). Null counts as a value."""

    def count_distinct(label: str, names: Sequence[str]) -> DataFrame:
        occurrences = df.groupBy(*map(column_named, names)).agg(
            count("*").alias("_rows")
        )
        return occurrences.agg(
            lit(label).alias("column_name"),
            count("*").alias("distinct_count"),
            (sum_or_zero("_rows") - count("*")).alias("surplus_rows"),
        )

    return union_by_name(
        *(count_distinct(name, [name]) for name in columns),
        count_distinct("*", columns),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of ``column``, most frequent first."""
    return _count_values(df, column).orderBy(*_frequency_sort_keys(column))


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of ``column`` and add each value's frequency rank as ``place``."""
    return with_row_numbers(_count_values(df, column), _frequency_sort_keys(column))


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column_named(column)).agg(count("*").alias("row_count"))


def _frequency_sort_keys(column: str) -> list[Column]:
    return [desc("row_count"), column_named(column).asc_nulls_last()]


def profile_value_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the format patterns of each column's values. The pattern is computed once per distinct value."""

    def count_values(name: str) -> DataFrame:
        text = column_named(name).cast("string").alias("text")
        return df.groupBy(text).count().withColumn("column_name", lit(name))

    occurrences = union_by_name(*map(count_values, columns))
    return occurrences.groupBy(
        "column_name", value_shape(col("text")).alias("shape")
    ).agg(
        F.sum("count").alias("row_count"),
        count("text").alias("distinct_values"),
        F.min("text").alias("example_value"),
    )


def orders_overview(orders: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct raw category count, and the raw and parsed date ranges."""
    date_text = col("order_date").cast("string")
    # Pre-aggregate so dates are compared and parsed once per category and date instead of once per row.
    category_stats = (
        orders.groupBy("category", "order_date")
        .count()
        .groupBy("category")
        .agg(
            F.sum("count").alias("row_count"),
            F.min(date_text).alias("earliest"),
            F.max(date_text).alias("latest"),
            F.min(parse_day(date_text)).alias("first_valid_date"),
            F.max(parse_day(date_text)).alias("last_valid_date"),
        )
    )
    return category_stats.agg(
        sum_or_zero("row_count").alias("row_count"),
        count("*").alias("distinct_categories"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.min("first_valid_date").alias("first_valid_date"),
        F.max("last_valid_date").alias("last_valid_date"),
    )


def compute_range_stats(spark: SparkSession, num_rows: int) -> DataFrame:
    """Aggregate ``spark.range(num_rows)`` on the executors as a smoke test for the session.

    The sum is null if it overflows 64 bits, which happens above roughly four billion rows.
    """
    return spark.range(num_rows).agg(
        count("*").alias("value_count"),
        F.min("id").alias("first_value"),
        F.max("id").alias("last_value"),
        when(count("*") == 0, 0).otherwise(try_sum("id")).alias("value_sum"),
    )
