"""Queries that validate orders against data quality rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ordermill.plans.validate import (
    QUARANTINED,
    ResultStore,
    quarantine_rows,
    screened_rows_dataset,
    validate_raw,
)
from ordermill.quality import learned_bounds, reports, screening, stored_rules
from ordermill.quality.evaluation import SuiteResult, validate_groups
from ordermill.quality.recovery import recover_orders
from ordermill.quality.suggestions import suggest_rules
from ordermill.quality.suites import BASIC_SUITE, FULL_SUITE
from ordermill.queries import sql_fragments as sql
from ordermill.queries.inputs import delivery, history, raw_orders
from ordermill.session import run_concurrently
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.tables import read_table, table_path


def validate_raw_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw orders with the full suite and return one result per rule."""
    result = validate_raw(spark, table_path(tables_dir, "raw_orders"), FULL_SUITE)
    return reports.build_rule_report(spark, result).select(
        "rule_kind", "column_name", "bad_rows", "passed", "gate_passed"
    )


VALIDATE_RAW_SUITE_SQL = f"SELECT *, bool_and(passed) OVER () AS gate_passed FROM {sql.evaluate_full_suite('raw_orders')}"


def validate_raw_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw orders with the basic suite and return one result per check."""
    result = validate_raw(spark, table_path(tables_dir, "raw_orders"), BASIC_SUITE)
    report_df = reports.build_rule_report(spark, result).withColumnRenamed(
        "rule_name", "check_name"
    )
    return report_df.select(
        "check_name", "bad_rows", "passed", "total_rows", "gate_passed"
    )


VALIDATE_RAW_BASIC_SQL = f"""
    SELECT *, (SELECT count(*) FROM raw_orders) AS total_rows, bool_and(passed) OVER () AS gate_passed
    FROM (
        SELECT 'not_empty' AS check_name, NULL::BIGINT AS bad_rows, count(*) > 0 AS passed FROM raw_orders
        UNION ALL SELECT 'required_keys', count(*), count(*) = 0 FROM raw_orders WHERE {sql.NULL_KEY}
        UNION ALL SELECT 'positive_quantity', count(*), count(*) = 0 FROM raw_orders WHERE quantity <= 0
        UNION ALL SELECT 'positive_unit_price', count(*), count(*) = 0 FROM raw_orders WHERE unit_price <= 0
    )
"""


def validate_two_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full suite on a clean batch and a dirty batch and return statistics for each run."""
    clean_result, dirty_result = _validate_tables(
        spark, tables_dir, "source_orders", "raw_orders"
    )
    return reports.build_run_statistics(
        spark, {"clean_run": clean_result, "dirty_run": dirty_result}
    )


VALIDATE_TWO_ROUNDS_SQL = " UNION ALL ".join(
    f"""SELECT '{label}' AS run_label, (SELECT count(*) FROM {table}) AS row_count, count(*)::INT AS evaluated_rules,
               (count(*) FILTER (passed))::INT AS passed_rules, (count(*) FILTER (NOT passed))::INT AS failed_rules,
               bool_and(passed) AS success,
               coalesce(list_sort(list(rule_kind || ':' || column_name) FILTER (NOT passed)), []) AS failures
        FROM {sql.evaluate_full_suite(table)}"""
    for label, table in (("clean_run", "source_orders"), ("dirty_run", "raw_orders"))
)


def store_validation_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save three validation runs and return the stored results. The third run reuses the second run's ID."""
    run_ids = {"raw_orders": "run_a", "delta_orders": "run_b", "source_orders": "run_b"}
    store = ResultStore(spark, create_scratch_folder(spark, "results"))
    for (table, run_id), result in zip(
        run_ids.items(), _validate_tables(spark, tables_dir, *run_ids)
    ):
        store.save(run_id, table, result)
    return store.read().select(
        "run_id",
        "rule_kind",
        "column_name",
        "asset_name",
        "bad_rows",
        "passed",
        "run_name",
    )


def _validate_tables(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> list[SuiteResult]:
    return run_concurrently(
        spark,
        [
            partial(validate_raw, spark, table_path(tables_dir, name))
            for name in table_names
        ],
    )


def stored_suites_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each stored rule for the raw orders, reporting 'invalid' for rules that cannot be applied."""
    return _apply_rule_table(spark, tables_dir, "raw_orders").drop("asset_name")


def stored_suites_other_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the results of each stored suite on the orders, lineitem and customer tables."""
    return stored_rules.summarize_suite_outcomes(
        _apply_rule_table(spark, tables_dir, "orders", "lineitem", "customer")
    )


def _apply_rule_table(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> DataFrame:
    assets = {name: read_table(spark, tables_dir, name) for name in table_names}
    return stored_rules.apply_stored_rules(
        read_table(spark, tables_dir, "quality_rules"), assets
    )


def suggest_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the clean source export to suggest rules for the raw orders, returned as rule table rows."""
    return suggest_rules(read_table(spark, tables_dir, "source_orders"), "raw_orders")


def unexpected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count occurrences of each value that violates the range, date or category rules."""
    return screening.find_unexpected_values(raw_orders(spark, tables_dir), FULL_SUITE)


UNEXPECTED_VALUES_SQL = f"""
    SELECT column_name, bad_text, bad_number, count(*) AS row_count, min(_source_file) AS first_file
    FROM (
        SELECT 'order_date' AS column_name, order_date AS bad_text, NULL::DOUBLE AS bad_number, _source_file
        FROM raw_orders WHERE {sql.BAD_DATE}
        UNION ALL SELECT 'category', category, NULL, _source_file FROM raw_orders WHERE {sql.BAD_CATEGORY}
        UNION ALL SELECT 'quantity', NULL, quantity, _source_file FROM raw_orders WHERE {sql.BAD_QUANTITY}
        UNION ALL SELECT 'unit_price', NULL, unit_price, _source_file FROM raw_orders WHERE {sql.BAD_PRICE}
    )
    GROUP BY ALL
"""


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the raw orders that fail the full suite and return them with their violation reasons."""
    screened_path = create_scratch_folder(spark, "screened")
    quarantine_rows(spark, table_path(tables_dir, "raw_orders"), screened_path)
    return (
        screened_rows_dataset(spark, screened_path)
        .read()
        .filter(col("outcome") == QUARANTINED)
        .drop("outcome")
    )


QUARANTINE_BAD_ROWS_SQL = f"""
    SELECT *, list_filter([
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN {sql.IS_DUPLICATE_ID} THEN 'repeated_order_id' END,
        CASE WHEN {sql.BAD_QUANTITY} THEN 'quantity_range' END,
        CASE WHEN {sql.BAD_PRICE} THEN 'price_range' END,
        CASE WHEN {sql.BAD_DATE} THEN 'date_shape' END,
        CASE WHEN {sql.BAD_CATEGORY} THEN 'unknown_category' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM raw_orders QUALIFY len(reasons) > 0
"""


def recover_quarantined_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply safe repairs to quarantined orders and return the repaired rows that pass validation."""
    screened_df = screening.with_violation_reasons(
        raw_orders(spark, tables_dir), FULL_SUITE
    )
    return recover_orders(screened_df.filter(size("reasons") > 0))


RECOVER_QUARANTINED_ORDERS_SQL = f"""
    WITH latest AS (
        SELECT *, {sql.CLOSEST_CATEGORY} AS closest FROM ({QUARANTINE_BAD_ROWS_SQL})
        QUALIFY {sql.VERSION_NUMBER} = 1 AND count(DISTINCT (customer_id, product_id)) OVER (PARTITION BY order_id) = 1
    ), repaired AS (
        SELECT latest.* EXCLUDE (reasons, closest) REPLACE (
            coalesce(day::VARCHAR, order_date) AS order_date,
            CASE WHEN closest.edits = 1 THEN closest.name ELSE category END AS category
        )
        FROM latest LEFT JOIN {sql.PARSED_DATES} ON text = trim(order_date, ' ')
    )
    FROM repaired WHERE NOT coalesce(order_id IS NULL OR customer_id IS NULL OR {sql.BAD_QUANTITY} OR {sql.BAD_PRICE}
                                     OR {sql.BAD_DATE} OR {sql.BAD_CATEGORY}, false)
"""


def gate_each_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each source file separately with the full suite to identify files that must be resent."""
    column_renames = {
        "null_order_id": "null_order_ids",
        "null_customer_id": "null_customer_ids",
        "repeated_order_id": "repeated_ids",
        "quantity_range": "bad_quantities",
        "price_range": "bad_prices",
        "date_shape": "bad_dates",
        "unknown_category": "bad_categories",
    }
    return validate_groups(
        raw_orders(spark, tables_dir), FULL_SUITE, ["_source_file"]
    ).withColumnsRenamed(column_renames)


GATE_EACH_SOURCE_FILE_SQL = f"""
    SELECT _source_file, count(*) AS row_count,
           count(*) FILTER (order_id IS NULL) AS null_order_ids,
           count(*) FILTER (customer_id IS NULL) AS null_customer_ids,
           count(*) FILTER (repeated) AS repeated_ids,
           count(*) FILTER {sql.BAD_QUANTITY} AS bad_quantities, count(*) FILTER {sql.BAD_PRICE} AS bad_prices,
           count(*) FILTER {sql.BAD_DATE} AS bad_dates, count(*) FILTER {sql.BAD_CATEGORY} AS bad_categories,
           null_order_ids + null_customer_ids + repeated_ids + bad_quantities + bad_prices + bad_dates
               + bad_categories = 0 AS passed
    FROM (SELECT *, count(order_id) OVER (PARTITION BY _source_file, order_id) > 1 AS repeated FROM raw_orders)
    GROUP BY _source_file
"""


def validator_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows rejected by each combination of the full suite, the basic suite and the cleaning step."""
    return screening.compare_rejections(raw_orders(spark, tables_dir))


VALIDATOR_DISAGREEMENT_SQL = f"""
    WITH flagged AS (
        SELECT coalesce(order_id IS NULL OR customer_id IS NULL OR {sql.IS_DUPLICATE_ID} OR {sql.BAD_QUANTITY}
                        OR {sql.BAD_PRICE} OR {sql.BAD_DATE} OR {sql.BAD_CATEGORY}, false) AS suite_rejects,
               coalesce({sql.NULL_KEY} OR quantity <= 0 OR unit_price <= 0, false) AS basic_rejects,
               NOT {sql.IS_CLEAN} AS cleaning_drops, 1 AS weight
        FROM raw_orders
        UNION ALL SELECT cell & 4 > 0, cell & 2 > 0, cell & 1 > 0, 0 FROM range(8) cells(cell)
    )
    SELECT suite_rejects, basic_rejects, cleaning_drops, sum(weight)::BIGINT AS row_count FROM flagged GROUP BY ALL
"""


def sampled_violation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the violation rate of each basic check from a 10% sample of the raw orders."""
    return screening.estimate_violation_rates(
        raw_orders(spark, tables_dir), BASIC_SUITE
    )


def learn_rule_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn per-category bounds from historical orders, store them, and validate the next batch against them."""
    bounds_dataset = Dataset(
        spark, create_scratch_folder(spark, "bounds"), learned_bounds.BOUNDS_SCHEMA
    )
    bounds_dataset.replace(learned_bounds.learn_bounds(history(spark, tables_dir)))
    return learned_bounds.validate_against_bounds(
        delivery(spark, tables_dir), bounds_dataset.read()
    )


LEARN_RULE_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT rules.category, '{column}' AS column_name, training_rows, min_value, max_value,
               count({column}) AS judged_rows,
               count(*) FILTER ({column} NOT BETWEEN min_value AND max_value) AS outside_rows
        FROM (
            SELECT category, count(*) AS training_rows,
                   list({column}::DOUBLE ORDER BY {column})[(count(*) + 99) // 100] AS min_value,
                   list({column}::DOUBLE ORDER BY {column})[(99 * count(*) + 99) // 100] AS max_value
            FROM {sql.HISTORY} GROUP BY category HAVING count(*) >= 30
        ) rules
        LEFT JOIN {sql.DELIVERY} delivery ON delivery.category IS NOT DISTINCT FROM rules.category
        GROUP BY rules.category, training_rows, min_value, max_value"""
    for column in ("quantity", "unit_price")
)
