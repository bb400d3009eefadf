"""Queries that monitor loads, incoming batches and validation runs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import loads, prices
from ordermill.quality.history import find_blocked_periods, compute_failure_trend
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import delivery, history, raw_orders, resent_orders
from ordermill.sources.tables import read_table


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute arrival lag per feed, which determines the lookback window a refresh needs."""
    return loads.compute_arrival_lags(raw_orders(spark, tables_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
    SELECT feed_folder, count(*) AS row_count, count(*) FILTER (days IS NULL) AS undated_rows,
           count(*) FILTER (days < 0) AS early_rows, count(*) FILTER (days IN (0, 1)) AS timely_rows,
           count(*) FILTER (days > 1) AS late_rows,
           (list(days ORDER BY days) FILTER (days >= 0))[(99 * (timely_rows + late_rows) + 99) // 100] AS p99_lag_days,
           max(days) FILTER (days >= 0) AS max_lag_days
    FROM (
        SELECT {sql.FEED_FOLDER} AS feed_folder, ({sql.utc_day("_ingested_at")} - {sql.ORDER_DAY})::INT AS days
        FROM raw_orders
    )
    GROUP BY feed_folder
"""


def daily_load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag anomalies in daily load volume against the same-weekday average of the previous four weeks."""
    return loads.detect_load_anomalies(raw_orders(spark, tables_dir))


DAILY_LOAD_ANOMALIES_SQL = f"""
    WITH loaded AS (SELECT {sql.utc_day("_ingested_at")} AS load_day, count(*) AS n FROM raw_orders GROUP BY 1
    ), calendar AS (
        SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day FROM loaded
    ), days AS (
        SELECT load_day, row_count, (lag(row_count, 7) OVER by_day + lag(row_count, 14) OVER by_day
                   + lag(row_count, 21) OVER by_day + lag(row_count, 28) OVER by_day) / 4 AS expected_rows
        FROM (SELECT load_day, coalesce(n, 0) AS row_count FROM calendar LEFT JOIN loaded USING (load_day))
        WINDOW by_day AS (ORDER BY load_day)
    )
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN expected_rows IS NULL THEN 'unknown'
                   WHEN row_count > 2 * expected_rows THEN 'spike' WHEN row_count < expected_rows / 2 THEN 'dip'
                   ELSE 'normal' END AS verdict
    FROM days
"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify which files in the resent batch were already ingested, including renamed or modified copies."""
    return loads.compare_files(
        resent_orders(spark, tables_dir), raw_orders(spark, tables_dir)
    )


REDELIVERED_FILES_SQL = f"FROM {sql.classify_files('resent_orders', 'raw_orders')}"


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure drift in category and price distributions between historical orders and the next batch."""
    return prices.compute_price_drift(
        history(spark, tables_dir), delivery(spark, tables_dir)
    )


DELIVERY_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT category, unit_price, 1 AS in_history, 0 AS in_delivery FROM {sql.HISTORY}
        UNION ALL SELECT category, unit_price, 0, 1 FROM {sql.DELIVERY}
    ), gaps AS (
        SELECT *, abs(sum(in_history) OVER cheaper / nullif(sum(in_history) OVER whole, 0)
                    - sum(in_delivery) OVER cheaper / nullif(sum(in_delivery) OVER whole, 0)) AS gap
        FROM sides WINDOW whole AS (PARTITION BY category), cheaper AS (PARTITION BY category ORDER BY unit_price)
    )
    SELECT category, sum(in_history)::BIGINT AS history_rows, sum(in_delivery)::BIGINT AS delivery_rows,
           sum(in_history) / nullif(sum(sum(in_history)) OVER (), 0) AS history_share,
           sum(in_delivery) / nullif(sum(sum(in_delivery)) OVER (), 0) AS delivery_share, max(gap) AS price_distance
    FROM gaps GROUP BY category
"""


def rule_failure_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the monthly failure rate of each rule."""
    return compute_failure_trend(read_table(spark, tables_dir, "validation_runs"))


RULE_FAILURE_TREND_SQL = f"""
    SELECT run_month, rule_kind, column_name, count(*) AS judged_runs, count(*) FILTER (NOT passed) AS failed_runs,
           failed_runs / judged_runs AS failure_rate, coalesce(sum(bad_rows), 0)::BIGINT AS total_bad_rows
    FROM (
        SELECT run_id, strftime({sql.utc_day("run_at")}, '%Y-%m') AS run_month, rule_kind, column_name,
               bool_and(passed) AS passed, max(bad_rows) AS bad_rows
        FROM (SELECT run_id, run_at, unnest(outcomes, recursive := true) FROM validation_runs)
        WHERE passed IS NOT NULL GROUP BY ALL
    )
    GROUP BY run_month, rule_kind, column_name
"""


def blocked_feed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods when a feed was blocked by consecutive validation failures."""
    return find_blocked_periods(read_table(spark, tables_dir, "validation_runs"))


BLOCKED_FEED_PERIODS_SQL = """
    WITH judged AS (
        SELECT *, coalesce(
            len(outcomes) > 0 AND len(list_filter(outcomes, lambda entry: entry.passed)) = len(outcomes), false
        ) AS good
        FROM validation_runs
    ), placed AS (
        SELECT *, row_number() OVER feed AS place, lead(run_at) OVER feed AS next_run_at,
               row_number() OVER (PARTITION BY feed_name, good ORDER BY run_at, run_id) AS place_among_alike
        FROM judged WINDOW feed AS (PARTITION BY feed_name ORDER BY run_at, run_id)
    )
    SELECT first(run_id ORDER BY place) AS first_run_id, feed_name, min(run_at) AS blocked_from,
           count(*) AS blocked_runs, coalesce(sum(batch_rows), 0)::BIGINT AS held_rows,
           last(next_run_at ORDER BY place) AS recovered_at
    FROM placed WHERE NOT good GROUP BY feed_name, place - place_among_alike
"""
