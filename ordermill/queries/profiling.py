"""Data profiling queries for the order tables and landing files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.operators import csv_files, profile
from ordermill.plans.explore import SAMPLE_ROWS, explore, render_sections
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import raw_orders, text_orders
from ordermill.schema import (
    AMOUNT_COLUMNS,
    ORDER_COLUMNS,
    RAW_SCHEMA,
    TEXT_ORDER_SCHEMA,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_table

log = logging.getLogger(__name__)


def explore_orders_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log the full exploratory report for the raw orders and return its one-row overview."""
    sections = explore(read_table(spark, tables_dir, "raw_orders"))
    sections["Overview"] = materialize(sections["Overview"])
    for line in render_sections(sections):
        log.info("%s", line)
    return sections["Overview"]


EXPLORE_ORDERS_OVERVIEW_SQL = f"""
    SELECT count(*) AS row_count, count(DISTINCT [category]) AS distinct_categories,
           min(order_date) AS earliest, max(order_date) AS latest,
           min({sql.ORDER_DAY}) AS first_valid_date, max({sql.ORDER_DAY}) AS last_valid_date
    FROM raw_orders
"""


def preview_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return five arbitrary raw orders without truncating their values."""
    return raw_orders(spark, tables_dir).limit(SAMPLE_ROWS)


def profile_schema_and_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data type and null count of each column in ``raw_orders`` and ``text_orders``."""
    raw_profile_df, text_profile_df = (
        profile.profile_columns(read_table(spark, tables_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("raw_orders", "text_orders")
    )
    return raw_profile_df.unionByName(text_profile_df)


PROFILE_SCHEMA_AND_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
               '{field.dataType.simpleString()}' AS data_type, true AS is_nullable,
               count(*) AS row_count, count(*) - count({field.name}) AS null_count
        FROM {table}"""
    for table, schema in (
        ("raw_orders", RAW_SCHEMA),
        ("text_orders", TEXT_ORDER_SCHEMA),
    )
    for ordinal, field in enumerate(schema, 1)
)


def profile_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct values in each order column, and the distinct rows overall."""
    return profile.distinct_counts(raw_orders(spark, tables_dir), ORDER_COLUMNS)


PROFILE_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS distinct_count,
               (SELECT count(*) FROM raw_orders) - count(*) AS surplus_rows
        FROM (SELECT DISTINCT {sql.ORDER_FIELDS if name == "*" else name} FROM raw_orders)"""
    for name in (*ORDER_COLUMNS, "*")
)


def describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for the raw amount columns."""
    return profile.describe_numbers(raw_orders(spark, tables_dir), AMOUNT_COLUMNS)


DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(finite) AS value_count, count({name}) - count(finite) AS non_finite_count,
               avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value,
               min(finite) AS min_value, max(finite) AS max_value
        FROM (SELECT *, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS finite FROM raw_orders)"""
    for name in AMOUNT_COLUMNS
)


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per category spelling, numbered from the most frequent."""
    return profile.ranked_value_counts(raw_orders(spark, tables_dir), "category")


CATEGORY_VALUE_COUNTS_SQL = """
    SELECT category, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, category) AS place
    FROM raw_orders GROUP BY category
"""


def value_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the value formats of each order column in ``text_orders``."""
    return profile.profile_value_formats(text_orders(spark, tables_dir), ORDER_COLUMNS)


VALUE_SHAPE_PROFILE_SQL = f"""
    SELECT column_name,
           regexp_replace(regexp_replace(regexp_replace(
               text, '[0-9]', '9', 'g'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g') AS shape,
           count(*) AS row_count, count(DISTINCT text) AS distinct_values, min(text) AS example_value
    FROM text_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN ({sql.ORDER_FIELDS})) GROUP BY ALL
"""


def range_smoke_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke-test the session by generating and aggregating a range with as many rows as the raw orders."""
    return profile.compute_range_stats(spark, raw_orders(spark, tables_dir).count())


RANGE_SMOKE_CHECK_SQL = """
    SELECT n AS value_count, CASE WHEN n > 0 THEN 0::BIGINT END AS first_value,
           CASE WHEN n > 0 THEN n - 1 END AS last_value, n * (n - 1) // 2 AS value_sum
    FROM (SELECT count(*) AS n FROM raw_orders)
"""


def landing_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift by comparing each landing file's header with the seven expected order columns."""
    files_df = read_table(spark, tables_dir, "landing_csv_files")
    return csv_files.detect_header_drift(
        files_df.select("file_id", "feed_name", "file_text")
    )


LANDING_HEADER_DRIFT_SQL = f"""
    SELECT file_id, feed_name, len(header)::INT AS field_count,
           list_filter(expected, lambda name: NOT list_contains(header, name)) AS missing_columns,
           list_filter(header, lambda name: NOT list_contains(expected, name)) AS extra_columns,
           CASE WHEN len(header) = 0 THEN 'empty' WHEN header = expected THEN 'exact'
                WHEN list_sort(header) = list_sort(expected) THEN 'reordered' ELSE 'changed' END AS header_status
    FROM (
        SELECT file_id, feed_name, coalesce(fields, []) AS header, string_split('{sql.ORDER_FIELDS}', ', ') AS expected
        FROM landing_csv_files LEFT JOIN (FROM {sql.CSV_RECORDS} WHERE record_no = 1) USING (file_id)
    )
"""


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the column types of each landing file from its own values."""
    files_df = read_table(spark, tables_dir, "landing_csv_files")
    return csv_files.infer_column_types(files_df.select("file_id", "file_text"))


INFER_CSV_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_id, record_no, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS field
        FROM {sql.CSV_RECORDS}
    ), headers AS (SELECT file_id, ordinal, field AS column_name FROM cells WHERE record_no = 1
    ), filled AS (
        SELECT file_id, ordinal, trim(field, ' ') AS text, regexp_full_match(text, '[+-]?[0-9]+') AS is_whole
        FROM cells WHERE record_no > 1 AND field <> ''
    )
    SELECT file_id, ordinal, column_name, count(text) AS value_count,
           CASE WHEN count(text) = 0 THEN 'string'
                WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(text, '{sql.DECIMAL}([eE][+-]?[0-9]+)?|NaN|-?Infinity')) THEN 'double'
                WHEN bool_and(len(text) = 10 AND try_cast(text AS DATE)::VARCHAR IS NOT DISTINCT FROM text) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM headers LEFT JOIN filled USING (file_id, ordinal) GROUP BY file_id, ordinal, column_name
"""
