"""Queries that run each zone job in a scratch directory and report on its output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.functions.text import empty_to_null, is_in_null_safe
from ordermill.plans.ingest import append_new_files, ingest_rows
from ordermill.plans.publish import (
    measure_published,
    measure_published_months,
    publish_curated,
    reopen_curated,
)
from ordermill.plans.reload import reload_files
from ordermill.plans.transform import reconcile, refresh_months, transform_raw
from ordermill.plans.upsert import CurrentOrders
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import (
    delta_orders,
    raw_orders,
    resent_orders,
    source_orders,
)
from ordermill.sources.catalog import scratch_database
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.tables import table_path
from ordermill.sources.zones import RawZone, ValidatedZone

# The week of the November sales.
_SALES_WEEK = (dt.date(2025, 11, 24), dt.date(2025, 11, 30))


def ingest_rows_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the typed source export into the raw zone and return the stored rows."""
    raw_path = create_scratch_folder(spark, "raw")
    ingest_rows(source_orders(spark, tables_dir), raw_path)
    return RawZone(spark, raw_path).read()


def raw_date_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read one week of orders from the raw zone, scanning only that week's partitions."""
    return _build_raw_zone(spark, tables_dir).read_days(*_SALES_WEEK)


RAW_DATE_RANGE_SCAN_SQL = f"FROM raw_orders WHERE {sql.ORDER_DAY} BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'"


def append_late_rows_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raw zone row counts per date before and after running the append twice with the same batch."""
    zone = _build_raw_zone(spark, tables_dir)
    # This acts as a snapshot: files are listed when the DataFrame is created, and appends do not modify them.
    before_df = zone.read()
    appended_dfs = [
        append_new_files(delta_orders(spark, tables_dir), zone.path) for _ in range(2)
    ]
    order_date = empty_to_null(col("order_date")).alias("order_date")
    one = lit(1)
    combined_df = union_by_name(
        before_df.select(order_date, one.alias("rows_before")),
        *(df.select(order_date, one.alias("rows_added")) for df in appended_dfs),
        zone.read().select(order_date, one.alias("rows_after"), "_source_file"),
    )
    return combined_df.groupBy("order_date").agg(
        *(
            sum_or_zero(column).alias(column)
            for column in ("rows_before", "rows_added", "rows_after")
        ),
        count_distinct("_source_file").alias("file_count"),
    )


APPEND_LATE_ROWS_TO_RAW_SQL = """
    SELECT nullif(order_date, '') AS order_date, count(*) FILTER (NOT is_new) AS rows_before,
           count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after, count(DISTINCT _source_file) AS file_count
    FROM (
        SELECT *, false AS is_new FROM raw_orders
        UNION ALL SELECT *, true FROM delta_orders WHERE _source_file NOT IN (SELECT _source_file FROM raw_orders)
    )
    GROUP BY 1
"""


def transform_raw_to_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform the raw orders and return the orders written to the validated zone."""
    return ValidatedZone(spark, _build_validated_zone(spark, tables_dir)).orders.read()


TRANSFORM_RAW_TO_VALIDATED_SQL = (
    f"SELECT {sql.ORDER_FIELDS}, revenue, order_month, order_year FROM {sql.HISTORY}"
)


def refresh_touched_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the next batch incrementally and return the customer summary with the refreshed months flagged."""
    validated_path = _build_validated_zone(spark, tables_dir)
    refreshed_months = refresh_months(
        delta_orders(spark, tables_dir), validated_path, "delta_orders"
    )
    summary_df = ValidatedZone(spark, validated_path).customer_summary.read()
    return summary_df.withColumn(
        "refreshed",
        is_in_null_safe(col("order_month"), refreshed_months).eqNullSafe(True),
    )


REFRESH_TOUCHED_MONTHS_SQL = f"""
    SELECT *, EXISTS (FROM {sql.DELIVERY} d WHERE d.order_month IS NOT DISTINCT FROM s.order_month) AS refreshed
    FROM ({sql.customer_summary(sql.clean_and_enrich("(FROM raw_orders UNION ALL FROM delta_orders)"))}) s
"""


def reload_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category summary after a delivery that adds some files, rewrites some and repeats others."""
    raw_path = _build_raw_zone(spark, tables_dir).path
    validated_path = create_scratch_folder(spark, "validated")
    transform_raw(spark, raw_path, validated_path)
    reload_files(
        resent_orders(spark, tables_dir), raw_path, validated_path, "resent_orders"
    )
    return ValidatedZone(spark, validated_path).category_summary.read()


RELOAD_CHANGED_FILES_SQL = f"""
    WITH taken AS (
        FROM {sql.classify_files(sql.as_stored("resent_orders"), sql.as_stored("raw_orders"))}
        WHERE file_status IN ('new', 'rewritten')
    ), reloaded AS (
        FROM raw_orders ANTI JOIN taken USING (_source_file)
        UNION ALL FROM resent_orders SEMI JOIN taken USING (_source_file)
    )
    {sql.category_summary(sql.clean_and_enrich("reloaded"))}
"""


def reconcile_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the raw and validated zones by month to check that all rows and revenue are accounted for."""
    return reconcile(
        spark,
        table_path(tables_dir, "raw_orders"),
        _build_validated_zone(spark, tables_dir),
    )


RECONCILE_ZONES_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS order_month, count(*) AS raw_rows, count(*) FILTER (NOT is_clean) AS dropped_rows,
           count(*) FILTER (is_clean) AS order_rows,
           coalesce(sum(quantity * unit_price) FILTER (is_clean), 0) AS order_revenue,
           order_revenue AS customer_revenue, order_revenue AS category_revenue, true AS balanced
    FROM (SELECT *, {sql.IS_CLEAN} AS is_clean FROM raw_orders) GROUP BY 1
"""


def publish_curated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the validated zone twice and return counts and revenue for the three catalog tables."""
    validated_path = _build_validated_zone(spark, tables_dir)
    curated_path = create_scratch_folder(spark, "curated")
    with scratch_database(spark) as database:
        for _ in range(2):
            publish_curated(spark, validated_path, curated_path, database)
        return measure_published(spark, database)


_PUBLISHED_TABLES = {
    "orders": f"SELECT order_month, revenue AS total_revenue FROM {sql.HISTORY}",
    "customer_summary": sql.customer_summary(sql.HISTORY),
    "category_summary": sql.category_summary(sql.HISTORY),
}
PUBLISH_CURATED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT order_month) AS month_count,
               coalesce(sum(total_revenue), 0) AS total_revenue
        FROM ({query})"""
    for table, query in _PUBLISHED_TABLES.items()
)


def reopen_published_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the three published tables from the catalog, re-register them, and return their monthly metrics."""
    curated_path = create_scratch_folder(spark, "curated")
    with scratch_database(spark) as database:
        publish_curated(
            spark, _build_validated_zone(spark, tables_dir), curated_path, database
        )
    with scratch_database(spark, database):
        reopen_curated(spark, curated_path, database)
        return measure_published_months(spark, database)


REOPEN_PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, order_month, count(*) AS row_count, sum(total_revenue) AS total_revenue
        FROM ({query}) GROUP BY order_month"""
    for table, query in _PUBLISHED_TABLES.items()
)


def upsert_delta_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the next batch into the current orders table and return every order with its change type."""
    table = CurrentOrders(spark, create_scratch_folder(spark, "current-orders"))
    table.load(raw_orders(spark, tables_dir))
    table.merge(delta_orders(spark, tables_dir), "delta_orders")
    return table.read_changes("delta_orders")


UPSERT_DELTA_ORDERS_SQL = f"""
    WITH earlier AS (FROM raw_orders WHERE order_id IS NOT NULL QUALIFY {sql.VERSION_NUMBER} = 1
    ), merged AS (
        FROM (FROM raw_orders UNION ALL FROM delta_orders) WHERE order_id IS NOT NULL QUALIFY {sql.VERSION_NUMBER} = 1
    )
    SELECT merged.*, CASE WHEN earlier.order_id IS NULL THEN 'inserted'
                          WHEN merged IS DISTINCT FROM earlier THEN 'updated' ELSE 'kept' END AS change_kind
    FROM merged LEFT JOIN earlier ON earlier.order_id = merged.order_id
"""


def _build_raw_zone(spark: SparkSession, tables_dir: str) -> RawZone:
    zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    zone.replace(raw_orders(spark, tables_dir))
    return zone


def _build_validated_zone(spark: SparkSession, tables_dir: str) -> str:
    path = create_scratch_folder(spark, "validated")
    transform_raw(spark, table_path(tables_dir, "raw_orders"), path)
    return path
