"""Queries for duplicate orders, order versions and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import versions
from ordermill.operators.cleaning import filter_known_customer_orders, filter_valid_rows
from ordermill.operators.duplicates import find_duplicate_clusters
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import raw_orders
from ordermill.schema import ORDER_COLUMNS


def repeated_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate order IDs with their version and source file counts."""
    return versions.find_duplicate_orders(raw_orders(spark, tables_dir))


REPEATED_ORDER_IDS_SQL = f"""
    SELECT order_id, count(*) AS row_count, count(DISTINCT ({sql.ORDER_FIELDS})) AS version_count,
           count(DISTINCT _source_file) AS file_count, min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the most recently ingested version of each."""
    return versions.get_latest_versions(raw_orders(spark, tables_dir))


LATEST_ORDER_VERSIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY order_id) AS delivery_count
    FROM raw_orders WHERE order_id IS NOT NULL QUALIFY {sql.VERSION_NUMBER} = 1
"""


def order_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each order correction with its changed columns, source file and ingestion time."""
    return versions.find_corrections(raw_orders(spark, tables_dir))


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER in_order THEN '{name}' END"
    for name in ORDER_COLUMNS
)
ORDER_CORRECTIONS_SQL = f"""
    SELECT order_id, row_number() OVER in_order AS version_no,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns,
           lag(_source_file) OVER in_order AS previous_file, _source_file, _ingested_at
    FROM (SELECT *, {sql.VERSION_NUMBER} AS age FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL))
    WINDOW in_order AS (PARTITION BY order_id ORDER BY age DESC)
    QUALIFY version_no > 1 AND len(changed_columns) > 0
"""


def repeat_revenue_overstatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how much of each month's reported revenue comes from duplicates and superseded versions."""
    return versions.compute_revenue_overstatement(raw_orders(spark, tables_dir))


REPEAT_REVENUE_OVERSTATEMENT_SQL = f"""
    SELECT order_month, sum(revenue) AS reported_revenue,
           coalesce(sum(revenue) FILTER (is_current), 0) AS current_revenue,
           coalesce(sum(revenue) FILTER (NOT is_current), 0) AS surplus_revenue,
           count(*) FILTER (NOT is_current) AS surplus_rows
    FROM (
        SELECT {sql.ORDER_MONTH} AS order_month, quantity * unit_price AS revenue,
               {sql.VERSION_NUMBER} = 1 AS is_current
        FROM raw_orders WHERE {sql.IS_CLEAN}
    )
    GROUP BY order_month
"""


def duplicate_order_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster order IDs that likely represent the same purchase resubmitted under a new ID."""
    return find_duplicate_clusters(
        filter_known_customer_orders(filter_valid_rows(raw_orders(spark, tables_dir)))
    )


DUPLICATE_ORDER_CLUSTERS_SQL = f"""
    WITH RECURSIVE spokes AS (
        SELECT DISTINCT order_id,
               min(order_id) OVER (PARTITION BY customer_id, product_id, order_date, quantity, unit_price) AS hub
        FROM {sql.HISTORY} WHERE order_date IS NOT NULL AND {sql.IS_IDENTIFIED_CUSTOMER} QUALIFY order_id <> hub
    ), links AS (SELECT order_id, hub AS other FROM spokes UNION SELECT hub, order_id FROM spokes
    ), reached AS (
        SELECT DISTINCT hub AS order_id, hub AS origin FROM spokes
        UNION
        SELECT other, origin FROM reached JOIN links USING (order_id) WHERE origin < other
    )
    SELECT order_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY order_id
"""
