"""Readers for the order tables used by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cleaning import prepare_orders
from ordermill.schema import ORDER_SCHEMA, RAW_SCHEMA, TEXT_ORDER_SCHEMA
from ordermill.sources.tables import read_table


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all orders ingested so far, without cleaning."""
    return read_table(spark, tables_dir, "raw_orders", RAW_SCHEMA)


def delta_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the next incremental batch of new, late-arriving and corrected orders."""
    return read_table(spark, tables_dir, "delta_orders", RAW_SCHEMA)


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a batch of complete files, many of which duplicate or correct previously ingested files."""
    return read_table(spark, tables_dir, "resent_orders", RAW_SCHEMA)


def source_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the typed source export, which has no audit columns."""
    return read_table(spark, tables_dir, "source_orders", ORDER_SCHEMA)


def text_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the orders that were ingested with every column as a string."""
    return read_table(spark, tables_dir, "text_orders", TEXT_ORDER_SCHEMA)


def history(
    spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw orders, cleaned and enriched."""
    return prepare_orders(raw_orders(spark, tables_dir), keep)


def delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the next incremental batch, cleaned and enriched."""
    return prepare_orders(delta_orders(spark, tables_dir))
