"""Row-level validation: find the rows and values that violate a suite, and compare quality gates."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import explode_records, alias_columns
from ordermill.functions.text import column_named, get_true_condition_names
from ordermill.operators.cleaning import is_clean
from ordermill.operators.joins import lookup_join
from ordermill.operators.versions import find_duplicate_values
from ordermill.quality.evaluation import rules_of_type, build_violation_aggregates
from ordermill.quality.rules import (
    Between,
    InSet,
    Matches,
    Positive,
    RowRule,
    Suite,
    Unique,
)
from ordermill.quality.suites import BASIC_SUITE, FULL_SUITE


def violates_any_row_rule(suite: Suite) -> Column:
    """Return a non-null predicate that is true when a row violates any of the suite's row rules."""
    violations = [rule.violated() for rule in rules_of_type(suite, RowRule).values()]
    return coalesce(reduce(or_, violations, lit(False)), lit(False))


def with_violation_reasons(df: DataFrame, suite: Suite) -> DataFrame:
    """Add a ``reasons`` column with the names of the rules each row violates, in suite order."""
    if inapplicable_rules := [
        name for name, rule in suite.items() if not rule.fits(df.schema)
    ]:
        raise ValueError(
            f"rules that cannot be applied to this table: {', '.join(inapplicable_rules)}"
        )
    flagged, violations = df, {}
    for index, (name, rule) in enumerate(suite.items()):
        if isinstance(rule, RowRule):
            violations[name] = rule.violated()
        elif isinstance(rule, Unique):
            marker_column = f"_repeated_{index}"
            duplicates = find_duplicate_values(df, rule.column).withColumnRenamed(
                "_occurrences", marker_column
            )
            flagged = lookup_join(flagged, duplicates, [rule.column], "left")
            violations[name] = col(marker_column).isNotNull()
    return flagged.select(
        *map(column_named, df.columns),
        get_true_condition_names(violations).alias("reasons"),
    )


def find_unexpected_values(raw: DataFrame, suite: Suite) -> DataFrame:
    """Return each distinct value that violates a value rule, with its row count and first source file."""
    rules = [
        rule
        for rule in suite.values()
        if isinstance(rule, (Between, Positive, Matches, InSet))
    ]
    violations = {
        column: reduce(
            or_, (rule.violated() for rule in rules if rule.column == column)
        )
        for column in dict.fromkeys(rule.column for rule in rules)
    }

    def build_record(column: str) -> dict[str, object]:
        is_numeric = isinstance(raw.schema[column].dataType, NumericType)
        return {
            "offends": violations[column],
            "column_name": column,
            "bad_text": lit(None if is_numeric else column_named(column)).cast(
                "string"
            ),
            "bad_number": lit(column_named(column) if is_numeric else None).cast(
                "double"
            ),
        }

    records = raw.filter(reduce(or_, violations.values())).select(
        "_source_file", explode_records(map(build_record, violations))
    )
    return (
        records.filter("offends")
        .groupBy("column_name", "bad_text", "bad_number")
        .agg(count("*").alias("row_count"), F.min("_source_file").alias("first_file"))
    )


def compare_rejections(raw: DataFrame) -> DataFrame:
    """Count rows for each combination of rejection by the full suite, the basic suite and cleaning.

    Combinations are first counted per order id. All rows of a duplicate id are then counted as rejected
    by the full suite, which avoids joining the duplicate ids back onto the rows.
    """
    flags = {
        "suite_rejects": violates_any_row_rule(FULL_SUITE),
        "basic_rejects": violates_any_row_rule(BASIC_SUITE),
        "cleaning_drops": ~is_clean(),
    }
    count_columns = {
        combo: f"cell_{index}"
        for index, combo in enumerate(product((False, True), repeat=len(flags)))
    }
    per_order = (
        raw.select("order_id", *alias_columns(flags))
        .groupBy("order_id")
        .agg(
            *(
                count_if(_all_equal(dict(zip(flags, combo)))).alias(name)
                for combo, name in count_columns.items()
            )
        )
    )
    is_duplicate = sum(col(name) for name in count_columns.values()) > 1

    def count_rows(combo: tuple[bool, ...]) -> Column:
        suite_rejects, *other_flags = combo
        duplicate_only = when(
            is_duplicate, col(count_columns[(False, *other_flags)])
        ).otherwise(0)
        return sum_or_zero(
            col(count_columns[combo])
            + (duplicate_only if suite_rejects else -duplicate_only)
        )

    return per_order.agg(
        explode_records(
            {**dict(zip(flags, combo)), "row_count": count_rows(combo)}
            for combo in count_columns
        )
    )


def _all_equal(expected_values: dict[str, bool]) -> Column:
    return reduce(and_, (col(name) == value for name, value in expected_values.items()))


def estimate_violation_rates(
    df: DataFrame, suite: Suite, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each row rule's violation rate from a random sample of a table read from Parquet.

    Rows are sampled by hashing their file and row index, so duplicate rows are sampled independently
    and the sample is deterministic regardless of how files are split across tasks.
    """
    row_hash = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index", lit(seed)
    )
    counts = df.filter(row_hash / 2.0**64 + 0.5 < fraction).agg(
        *build_violation_aggregates(suite)
    )
    return counts.select(
        explode_records(
            {
                "check_name": name,
                "sample_rows": col("row_count"),
                "sample_bad_rows": column_named(name),
                "estimated_rate": try_divide(column_named(name), "row_count"),
            }
            for name in rules_of_type(suite, RowRule)
        )
    )
