"""Approximate queries for cases where exact results are too expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import sketches
from ordermill.queries.inputs import history, raw_orders
from ordermill.schema import ID_COLUMNS
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import create_scratch_folder


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct orders, customers and products loaded each month."""
    return sketches.estimate_monthly_distinct_counts(raw_orders(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate order revenue quantiles for each category."""
    return sketches.estimate_revenue_quantiles(history(spark, tables_dir))


def approx_frequent_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters in each ID column, such as shared accounts, placeholders and best sellers."""
    return sketches.find_frequent_values(raw_orders(spark, tables_dir), ID_COLUMNS)


def approx_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct customers per category from stored sketches."""
    sketch_dataset = Dataset(
        spark, create_scratch_folder(spark, "reach"), sketches.REACH_SKETCH_SCHEMA
    )
    sketch_dataset.replace(sketches.build_reach_sketches(history(spark, tables_dir)))
    return sketches.estimate_customer_reach(sketch_dataset.read())
