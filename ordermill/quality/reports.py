"""Convert validation results to DataFrames for display or storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from ordermill.quality.evaluation import SuiteResult
from ordermill.schema import BIGINT, BOOLEAN, INT, STRING, struct_of
from ordermill.sources.tables import create_literal_table

RULE_REPORT_SCHEMA = struct_of(
    rule_name=STRING,
    rule_kind=STRING,
    column_name=STRING,
    bad_rows=BIGINT,
    passed=BOOLEAN,
    total_rows=BIGINT,
    gate_passed=BOOLEAN,
)
STATISTICS_SCHEMA = struct_of(
    run_label=STRING,
    row_count=BIGINT,
    evaluated_rules=INT,
    passed_rules=INT,
    failed_rules=INT,
    success=BOOLEAN,
    failures=ArrayType(STRING),
)


def build_rule_report(spark: SparkSession, suite_result: SuiteResult) -> DataFrame:
    """Return one row per rule, including the table's row count and the overall pass/fail status."""
    summary = (suite_result.row_count, suite_result.passed)
    rows = [
        (r.name, r.rule.kind, r.rule.subject, r.bad_rows, r.passed, *summary)
        for r in suite_result.results
    ]
    return create_literal_table(spark, rows, RULE_REPORT_SCHEMA)


def build_run_statistics(
    spark: SparkSession, suite_results: Mapping[str, SuiteResult]
) -> DataFrame:
    """Return one row per labelled suite result, listing its failed rules as 'kind:column'."""
    rows = []
    for label, suite_result in suite_results.items():
        failures = sorted(
            f"{failure.rule.kind}:{failure.rule.subject}"
            for failure in suite_result.failures
        )
        rows.append(
            (
                label,
                suite_result.row_count,
                *suite_result.tally,
                suite_result.passed,
                failures,
            )
        )
    return create_literal_table(spark, rows, STATISTICS_SCHEMA)
