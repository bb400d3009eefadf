"""Revenue summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import rankings, summaries
from ordermill.operators.baskets import find_frequent_itemsets
from ordermill.operators.cleaning import (
    filter_dated_orders,
    filter_known_customer_orders,
)
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import history
from ordermill.sources.catalog import temporary_view


def customer_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue, order count and quantity by customer and month."""
    return summaries.customer_summary(history(spark, tables_dir))


CUSTOMER_MONTHLY_SUMMARY_SQL = sql.customer_summary(sql.HISTORY)


def category_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue, order count and average unit price by category and month."""
    return summaries.category_summary(history(spark, tables_dir))


CATEGORY_MONTHLY_SUMMARY_SQL = sql.category_summary(sql.HISTORY)


def top_orders_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten order rows by revenue, using SQL on a temporary view in place of the published table."""
    with temporary_view(history(spark, tables_dir), "orders") as view_name:
        return rankings.largest_orders(spark, view_name)


TOP_ORDERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, order_id, customer_id, category)::INT AS place,
           order_id, customer_id, category, revenue
    FROM {sql.HISTORY} QUALIFY place <= 10
"""


def customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all customer-months by revenue, highest first."""
    return rankings.rank_customer_months(history(spark, tables_dir))


CUSTOMERS_BY_REVENUE_SQL = f"""
    SELECT customer_id, order_month, total_revenue,
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC, customer_id, order_month) AS place
    FROM ({CUSTOMER_MONTHLY_SUMMARY_SQL})
"""


def categories_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all category-months by revenue, both overall and within each month."""
    return rankings.rank_category_months(history(spark, tables_dir))


CATEGORIES_BY_REVENUE_SQL = f"""
    SELECT category, order_month, total_revenue, order_count,
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC, category, order_month) AS place,
           row_number() OVER (
               PARTITION BY order_month ORDER BY round(total_revenue, 2) DESC, category
           ) AS place_in_month
    FROM ({CATEGORY_MONTHLY_SUMMARY_SQL})
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return rankings.top_products(history(spark, tables_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
    SELECT category, order_month,
           row_number() OVER (cell ORDER BY round(total_revenue, 2) DESC, product_id)::INT AS place,
           product_id, total_revenue, total_revenue / sum(total_revenue) OVER cell AS revenue_share
    FROM (SELECT category, order_month, product_id, sum(revenue) AS total_revenue FROM {sql.HISTORY} GROUP BY ALL)
    WINDOW cell AS (PARTITION BY category, order_month)
    QUALIFY place <= 5
"""


def category_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and year-to-date revenue per category."""
    return summaries.compute_category_growth(history(spark, tables_dir))


CATEGORY_MONTH_GROWTH_SQL = f"""
    WITH monthly AS (
        SELECT category, order_month, order_year, order_year * 12 + month(order_day) AS month_no,
               sum(revenue) AS total_revenue
        FROM {sql.HISTORY} WHERE order_day IS NOT NULL GROUP BY ALL
    )
    SELECT m.category, m.order_month, m.total_revenue,
           m.total_revenue / last_month.total_revenue AS month_ratio,
           m.total_revenue / last_year.total_revenue AS year_ratio,
           sum(m.total_revenue) OVER (PARTITION BY m.category, m.order_year ORDER BY m.month_no) AS year_to_date
    FROM monthly m
    LEFT JOIN monthly last_month
        ON last_month.category IS NOT DISTINCT FROM m.category AND last_month.month_no = m.month_no - 1
    LEFT JOIN monthly last_year
        ON last_year.category IS NOT DISTINCT FROM m.category AND last_year.month_no = m.month_no - 12
"""


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up revenue, order and customer counts by category and month, with monthly, yearly and grand totals."""
    return summaries.compute_subtotals(history(spark, tables_dir))


REVENUE_SUBTOTALS_SQL = f"""
    SELECT CASE grouping(order_year, order_month, category)
               WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
           order_year, order_month, category, sum(revenue) AS total_revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM {sql.HISTORY} GROUP BY ROLLUP (order_year, order_month, category) HAVING count(*) > 0
"""


def customer_revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue and compute their cumulative share of the total."""
    return rankings.revenue_concentration(history(spark, tables_dir))


CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
    SELECT *, row_number() OVER ranked AS place,
           sum(total_revenue) OVER ranked / sum(total_revenue) OVER () AS cumulative_share
    FROM (SELECT customer_id, sum(revenue) AS total_revenue FROM {sql.HISTORY} GROUP BY ALL)
    WINDOW ranked AS (ORDER BY round(total_revenue, 2) DESC, customer_id)
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, grouped by first order month."""
    return summaries.compute_cohort_retention(
        filter_known_customer_orders(history(spark, tables_dir))
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY customer_id))::DATE AS cohort
        FROM {sql.HISTORY} WHERE order_day IS NOT NULL AND {sql.IS_IDENTIFIED_CUSTOMER}
    ), cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    SELECT left(cohort::VARCHAR, 7) AS cohort_month, datediff('month', cohort, order_day)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           count(DISTINCT customer_id) / cohort_size AS retention, sum(revenue) AS total_revenue
    FROM dated JOIN cohorts USING (cohort) GROUP BY cohort_month, months_since, cohort_size
"""


def summary_source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source files behind every figure of the category summary."""
    return summaries.compute_source_lineage(
        history(spark, tables_dir, keep=["_ingested_at", "_source_file"])
    )


SUMMARY_SOURCE_LINEAGE_SQL = f"""
    SELECT category, order_month, _source_file, count(*) AS row_count, sum(revenue) AS file_revenue,
           sum(revenue) / sum(sum(revenue)) OVER (PARTITION BY category, order_month) AS revenue_share,
           max(_ingested_at) AS last_loaded
    FROM {sql.HISTORY} GROUP BY category, order_month, _source_file
"""


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find product sets that appear in at least ten baskets, where a basket is one customer's orders on one day."""
    return find_frequent_itemsets(
        filter_dated_orders(filter_known_customer_orders(history(spark, tables_dir)))
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT customer_id, order_day, product_id
        FROM {sql.HISTORY} WHERE order_day IS NOT NULL AND {sql.IS_IDENTIFIED_CUSTOMER}
    ), held AS (
        SELECT customer_id, order_day, [product_id] AS products FROM items
        UNION ALL
        SELECT customer_id, order_day, list_append(products, product_id)
        FROM held JOIN items USING (customer_id, order_day)
        WHERE product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 10
    )
    SELECT array_to_string(products, '|') AS product_set, len(products)::INT AS set_size, count(*) AS basket_count
    FROM held WHERE len(products) > 1 GROUP BY products
"""
