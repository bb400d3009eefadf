"""Queries that clean orders and detect the data quality issues that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import categories, cleaning, prices
from ordermill.operators.clipping import clip_prices
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import history, raw_orders, text_orders


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the amounts in ``text_orders`` to numeric types, using null for unparseable values."""
    return cleaning.cast_orders(text_orders(spark, tables_dir))


LENIENT_CAST_SQL = f"FROM {sql.cast_amounts('text_orders')}"


def clean_text_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``text_orders`` as typed, cleaned rows."""
    return cleaning.clean_orders(text_orders(spark, tables_dir))


CLEAN_TEXT_ORDERS_SQL = f"SELECT {sql.ORDER_FIELDS} FROM {sql.clean_and_enrich(sql.cast_amounts('text_orders'))}"


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``text_orders`` and add revenue, month and year columns."""
    return cleaning.prepare_orders(text_orders(spark, tables_dir))


ENRICH_ORDERS_SQL = f"SELECT * EXCLUDE (order_day) FROM {sql.clean_and_enrich(sql.cast_amounts('text_orders'))}"


def cleaning_loss_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the ``text_orders`` rows that cleaning drops for each reason, and the rows it keeps."""
    return cleaning.count_rows_by_drop_reason(text_orders(spark, tables_dir))


CLEANING_LOSS_BY_REASON_SQL = f"""
    WITH judged AS (
        SELECT CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 1
                    WHEN quantity_text IS NULL THEN 2 WHEN quantity IS NULL THEN 3 WHEN quantity <= 0 THEN 4
                    WHEN price_text IS NULL THEN 5 WHEN unit_price IS NULL THEN 6 WHEN unit_price <= 0 THEN 7
                    ELSE 8 END AS step
        FROM {sql.cast_amounts("(SELECT *, quantity AS quantity_text, unit_price AS price_text FROM text_orders)")}
    )
    SELECT outcome, step_no, count(step) AS row_count,
           count(step) / nullif((SELECT count(*) FROM judged), 0) AS row_share
    FROM (VALUES ('null_key', 1), ('quantity_missing', 2), ('quantity_unreadable', 3), ('quantity_not_positive', 4),
                 ('price_missing', 5), ('price_unreadable', 6), ('price_not_positive', 7), ('kept', 8)
         ) steps(outcome, step_no)
    LEFT JOIN judged ON step = step_no GROUP BY outcome, step_no
"""


def repair_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize each raw order's date to yyyy-MM-dd if its format is recognized."""
    repaired_df = cleaning.repair_dates(raw_orders(spark, tables_dir))
    return repaired_df.select(
        "order_id", "_source_file", "order_date", "date_form", "repaired_date"
    )


REPAIR_ORDER_DATES_SQL = f"""
    SELECT order_id, _source_file, order_date,
           coalesce(form, CASE WHEN trim(order_date, ' ') <> '' THEN 'unreadable' ELSE 'missing' END) AS date_form,
           day::VARCHAR AS repaired_date
    FROM raw_orders LEFT JOIN {sql.PARSED_DATES} ON text = trim(order_date, ' ')
"""


def misspelled_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return unknown categories, each with the closest known category by edit distance, if one is close enough."""
    return categories.suggest_categories(raw_orders(spark, tables_dir))


MISSPELLED_CATEGORIES_SQL = f"""
    WITH strays AS (
        SELECT {sql.CATEGORY} AS category, count(*) AS row_count FROM raw_orders WHERE {sql.BAD_CATEGORY} GROUP BY 1
    )
    SELECT category, row_count, CASE WHEN closest.edits <= 2 THEN closest.name END AS suggestion,
           CASE WHEN closest.edits <= 2 THEN closest.edits::INT END AS edit_distance
    FROM (SELECT *, {sql.CLOSEST_CATEGORY} AS closest FROM strays)
"""


def product_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products whose revenue is split across multiple categories."""
    return categories.find_category_conflicts(raw_orders(spark, tables_dir))


PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
    SELECT product_id, count(*) AS category_count, sum(n)::BIGINT AS row_count,
           first(category ORDER BY n DESC, category) AS main_category, (sum(n) - max(n))::BIGINT AS other_rows
    FROM (
        SELECT product_id, {sql.CATEGORY} AS category, count(*) AS n
        FROM raw_orders WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
    )
    GROUP BY product_id HAVING count(*) > 1
"""


def product_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders priced at more than four times, or less than a quarter of, their product's median price."""
    outliers_df = prices.find_price_outliers(
        cleaning.filter_valid_rows(raw_orders(spark, tables_dir))
    )
    return outliers_df.select(
        "order_id",
        "product_id",
        "_source_file",
        "unit_price",
        "median_price",
        "price_ratio",
    )


PRODUCT_PRICE_OUTLIERS_SQL = f"""
    SELECT order_id, product_id, _source_file, unit_price, median_price, unit_price / median_price AS price_ratio
    FROM {sql.HISTORY} JOIN (
        SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM {sql.HISTORY} GROUP BY product_id HAVING count(*) >= 5
    ) USING (product_id)
    WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
"""


def clipped_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each category's typical price range by repeating 3-sigma clipping until convergence."""
    return clip_prices(history(spark, tables_dir))


CLIPPED_PRICE_BOUNDS_SQL = f"""
    WITH RECURSIVE kept AS (
        SELECT category, unit_price, 0 AS pass FROM {sql.HISTORY}
        UNION ALL
        SELECT category, unit_price, pass + 1
        FROM (
            SELECT *, min(unit_price) OVER same < max(unit_price) OVER same
                  AND abs(unit_price - avg(unit_price) OVER same) > 3 * stddev_samp(unit_price) OVER same AS extreme
            FROM kept WINDOW same AS (PARTITION BY category)
        )
        QUALIFY NOT extreme AND bool_or(extreme) OVER (PARTITION BY category)
    )
    SELECT category, max(count(*)) OVER (PARTITION BY category) AS row_count, count(*) AS kept_rows,
           pass AS round_count, min(unit_price) AS low_price, max(unit_price) AS high_price,
           avg(unit_price) AS mean_price
    FROM kept GROUP BY category, pass QUALIFY pass = max(pass) OVER (PARTITION BY category)
"""
