"""Evaluate a suite against a table, with one scan for all row rules and one small shuffle per uniqueness rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.functions.text import column_named
from ordermill.quality.rules import RowRule, Rule, Suite, TableRule, Unique

R = TypeVar("R", bound=Rule)


@dataclass(frozen=True)
class RuleResult:
    """The result of one rule. 'invalid' means the rule could not be applied, which also fails the quality gate."""

    name: str
    rule: Rule
    outcome: Literal["passed", "failed", "invalid"]
    bad_rows: int | None = None
    bad_files: int | None = None

    @property
    def passed(self) -> bool:
        return self.outcome == "passed"

    @property
    def violations(self) -> int | None:
        """The number of rows that violate the rule, or the number of files missing its column."""
        return self.bad_files if self.bad_rows is None else self.bad_rows


@dataclass(frozen=True)
class SuiteResult:
    """The result of evaluating a suite against one table."""

    row_count: int
    results: tuple[RuleResult, ...]

    @property
    def failures(self) -> list[RuleResult]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    @property
    def tally(self) -> tuple[int, int, int]:
        """The counts of evaluated, passed and failed rules."""
        return (
            len(self.results),
            len(self.results) - len(self.failures),
            len(self.failures),
        )


def rules_of_type(suite: Suite, rule_type: type[R]) -> dict[str, R]:
    """Return the suite's rules of the given type, keyed by name."""
    return {name: rule for name, rule in suite.items() if isinstance(rule, rule_type)}


def build_violation_aggregates(suite: Suite) -> list[Column]:
    """Build streaming-compatible aggregates: ``row_count`` and a violation count named after each row rule."""
    aggregates = [
        count_if(rule.violated()).alias(name)
        for name, rule in rules_of_type(suite, RowRule).items()
    ]
    return [count("*").alias("row_count"), *aggregates]


def count_violations(
    df: DataFrame, suite: Suite, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``row_count`` and a violation count per rule. Uniqueness is checked within each group."""
    parts = [df.groupBy(*group_by).agg(*build_violation_aggregates(suite))]
    for name, rule in rules_of_type(suite, Unique).items():
        value = column_named(rule.column)
        value_counts = (
            df.filter(value.isNotNull())
            .groupBy(*group_by, value.alias("_value"))
            .count()
        )
        parts.append(
            value_counts.filter(col("count") > 1).select(
                *group_by, col("count").alias(name)
            )
        )
    if len(parts) == 1:
        return parts[0]
    count_columns = ["row_count", *_get_counted_rule_names(suite)]
    return (
        union_by_name(*parts)
        .groupBy(*group_by)
        .agg(*(sum_or_zero(column_named(name)).alias(name) for name in count_columns))
    )


def has_no_violations(suite: Suite) -> Column:
    """Return a predicate that is true when all violation counts from ``count_violations`` are 0."""
    return sum(map(column_named, _get_counted_rule_names(suite)), lit(0)) == 0


def validate_groups(df: DataFrame, suite: Suite, group_by: Sequence[str]) -> DataFrame:
    """Validate each group, such as a source file, independently. Return its violation counts and ``passed`` flag."""
    return count_violations(df, suite, group_by).withColumn(
        "passed", has_no_violations(suite)
    )


def _get_counted_rule_names(suite: Suite) -> list[str]:
    return [name for name, rule in suite.items() if isinstance(rule, (RowRule, Unique))]


def evaluate_suite(df: DataFrame, suite: Suite) -> SuiteResult:
    """Evaluate every rule, even after a failure. Inapplicable rules are reported as 'invalid' instead of raising."""
    schema = df.schema
    applicable_rules = {name: rule for name, rule in suite.items() if rule.fits(schema)}
    (counts,) = count_violations(df, applicable_rules).collect()

    def evaluate_rule(name: str, rule: Rule) -> RuleResult:
        if name not in applicable_rules:
            return RuleResult(name, rule, "invalid")
        if isinstance(rule, TableRule):
            return RuleResult(
                name,
                rule,
                "passed" if rule.holds(schema, counts["row_count"]) else "failed",
            )
        return RuleResult(
            name, rule, "failed" if counts[name] else "passed", counts[name]
        )

    return SuiteResult(
        counts["row_count"],
        tuple(evaluate_rule(name, rule) for name, rule in suite.items()),
    )
