"""Load validation suites from a rule table or a JSON file. Definitions are hand-written and may be invalid."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, count_if
from pyspark.sql.types import ArrayType

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import matches_fully
from ordermill.quality.evaluation import evaluate_suite
from ordermill.quality.rules import (
    Between,
    ColumnExists,
    InSet,
    Matches,
    NotNull,
    RowCount,
    Rule,
    Suite,
    Unique,
    InvalidRule,
)
from ordermill.schema import BIGINT, DOUBLE, STRING, struct_of
from ordermill.sources.tables import create_literal_table

RULE_TABLE_SCHEMA = struct_of(
    rule_id=BIGINT,
    suite_name=STRING,
    asset_name=STRING,
    rule_kind=STRING,
    column_name=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    regex_text=STRING,
    value_set=ArrayType(STRING),
)
OUTCOME_SCHEMA = struct_of(
    rule_id=BIGINT,
    asset_name=STRING,
    suite_name=STRING,
    rule_kind=STRING,
    column_name=STRING,
    bad_rows=BIGINT,
    outcome=STRING,
)

# Maps JSON expectation types to the seven stored rule kinds.
_RULE_KIND_BY_EXPECTATION = {
    "expect_table_row_count_to_be_between": "row_count",
    "expect_column_to_exist": "column_exists",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_unique": "unique",
    "expect_column_values_to_be_between": "between",
    "expect_column_values_to_match_regex": "regex",
    "expect_column_values_to_be_in_set": "in_set",
}


def apply_stored_rules(
    rules_df: DataFrame, assets: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate the stored rules that target ``assets`` and return one outcome per rule.

    The rules are configuration, so they are collected to the driver. All suites for a table share one scan.
    """
    spark = rules_df.sparkSession
    definitions = rules_df.filter(col("asset_name").isin(list(assets))).collect()
    outcomes = []
    for asset_name, df in assets.items():
        asset_rules = [row for row in definitions if row.asset_name == asset_name]
        suite = {
            f"rule_{index}": build_rule(
                spark,
                row.rule_kind,
                row.column_name,
                row.min_value,
                row.max_value,
                row.regex_text,
                row.value_set,
            )
            for index, row in enumerate(asset_rules)
        }
        results = evaluate_suite(df, suite).results if suite else ()
        outcomes += [
            (
                row.rule_id,
                asset_name,
                row.suite_name,
                row.rule_kind,
                row.column_name,
                result.bad_rows,
                result.outcome,
            )
            for row, result in zip(asset_rules, results)
        ]
    return create_literal_table(spark, outcomes, OUTCOME_SCHEMA)


def summarize_suite_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``apply_stored_rules`` by asset and suite. Invalid rules count as failed."""
    passed = col("outcome") == "passed"
    return outcomes_df.groupBy("asset_name", "suite_name").agg(
        count("*").alias("evaluated_rules"),
        count_if(passed).alias("passed_rules"),
        count_if(~passed).alias("failed_rules"),
        sum_or_zero("bad_rows").alias("violations"),
        bool_and(passed).alias("success"),
    )


def read_suite_file(spark: SparkSession, path: str) -> Suite:
    """Read a suite from a JSON file of the form ``{"expectations": [{"expectation_type": ..., "kwargs": {...}}]}``.

    In this format a ``regex`` may match anywhere in the value. Set membership uses exact matching unless
    ``"normalize": true`` is given. An unsupported argument produces an ``InvalidRule``.
    """
    (document,) = spark.read.text(path, wholetext=True).collect()
    entries = json.loads(document.value)["expectations"]
    return {
        f"rule_{index}": _parse_expectation(spark, entry)
        for index, entry in enumerate(entries, 1)
    }


def _parse_expectation(spark: SparkSession, entry: Mapping[str, Any]) -> Rule:
    kwargs = dict(entry.get("kwargs", {}))
    if unknown_args := kwargs.keys() - {
        "column",
        "min_value",
        "max_value",
        "regex",
        "value_set",
        "normalize",
    }:
        return InvalidRule(f"unknown arguments {sorted(unknown_args)}")
    if kwargs.get("regex") is not None:
        kwargs["regex"] = f"(?s:.*?)(?:{kwargs['regex']})(?s:.*)"
    expectation_type = entry["expectation_type"]
    return build_rule(
        spark,
        _RULE_KIND_BY_EXPECTATION.get(expectation_type, expectation_type),
        **kwargs,
    )


def build_rule(
    spark: SparkSession,
    kind: str,
    column: str | None = None,
    min_value: float | None = None,
    max_value: float | None = None,
    regex: str | None = None,
    value_set: Sequence[str | None] | None = None,
    normalize: bool = False,
) -> Rule:
    """Build a rule from a stored definition, or return an ``InvalidRule`` with the reason it is invalid."""
    column = column or ""
    match kind:
        case RowCount.kind:
            return RowCount(min_value, max_value)
        case ColumnExists.kind:
            return ColumnExists(column)
        case NotNull.kind:
            return NotNull(column)
        case Unique.kind:
            return Unique(column)
        case Between.kind:
            return Between(column, min_value, max_value)
        case Matches.kind:
            pattern = None if regex is None else _to_embeddable_pattern(spark, regex)
            return (
                InvalidRule("missing or broken pattern")
                if pattern is None
                else Matches(column, pattern)
            )
        case InSet.kind:
            if value_set is None:
                return InvalidRule("missing value set")
            return InSet(
                column,
                tuple(value for value in value_set if value is not None),
                normalize,
            )
    return InvalidRule(f"unknown rule kind {kind!r}")


def _to_embeddable_pattern(spark: SparkSession, regex: str) -> str | None:
    r"""Return ``regex`` in a form that is safe to wrap in anchors, or None if it is not a valid Java regex.

    A valid pattern may end in an unterminated ``\Q`` quote or comment, which would consume the closing anchor.
    """
    if not _can_evaluate(spark, col("text").rlike(regex)):
        return None
    variants = (regex, regex + r"\E", regex + "\n")
    return next(
        (
            pattern
            for pattern in variants
            if _can_evaluate(spark, matches_fully(col("text"), pattern))
        ),
        None,
    )


def _can_evaluate(spark: SparkSession, expression: Column) -> bool:
    """Return whether ``expression`` evaluates without a regex error. Uses one literal row to avoid a Spark job."""
    try:
        spark.sql("VALUES ('') AS probe(text)").select(expression).collect()
    except PySparkException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        return False
    return True
