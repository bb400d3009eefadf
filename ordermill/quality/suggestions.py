"""Drafting a suite from a batch that is known to be good, as a start for a person to edit."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    regexp_replace,
    sort_array,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.functions.text import column_named, value_shape
from ordermill.quality.rules import (
    Between,
    ColumnExists,
    InSet,
    Matches,
    NotNull,
    RowCount,
    Unique,
)
from ordermill.quality.stored_rules import RULE_TABLE_SCHEMA
from ordermill.sources.tables import create_literal_table

_SHAPE_PATTERNS = {"9": "[0-9]+", "A": "[A-Z]+", "a": "[a-z]+"}


def suggest_rules(
    good: DataFrame,
    asset_name: str,
    suite_name: str = "suggested",
    max_set_size: int = 50,
) -> DataFrame:
    """Rows for the rule table, all of which hold for ``good``.

    Every column must exist. One without nulls, or an id without repeats, must stay so. Numbers must
    stay in their range. Text with few values must keep to them, and other text to its one shape, if it has one.
    """
    profiles = {
        row.name: row
        for row in union_by_name(
            *(_profile_column(good, field) for field in good.schema)
        ).collect()
    }
    drafts = (
        [{"rule_kind": RowCount.kind, "min_value": 1.0}]
        if any(row.rows for row in profiles.values())
        else []
    )
    for field in good.schema:
        for draft in _suggest_column_rules(
            good, field, profiles[field.name], max_set_size
        ):
            drafts.append({"column_name": field.name} | draft)
    labels = {"suite_name": suite_name, "asset_name": asset_name}
    rules = [
        labels | draft | {"rule_id": number} for number, draft in enumerate(drafts, 1)
    ]
    rows = ([rule.get(name) for name in RULE_TABLE_SCHEMA.names] for rule in rules)
    return create_literal_table(good.sparkSession, rows, RULE_TABLE_SCHEMA)


def _profile_column(table: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    number = (value if isinstance(field.dataType, NumericType) else lit(None)).cast(
        "double"
    )
    shape = (
        _generalize_shape(value)
        if isinstance(field.dataType, StringType)
        else lit(None).cast("string")
    )
    occurrences = (
        table.groupBy(column_named(field.name).alias("value"))
        .count()
        .withColumn("shape", shape)
    )
    return occurrences.agg(
        lit(field.name).alias("name"),
        sum_or_zero("count").alias("rows"),
        sum_or_zero(when(value.isNotNull(), col("count"))).alias("filled"),
        count(value).alias("different"),
        F.min(number).alias("least"),
        F.max(number).alias("greatest"),
        when(F.min("shape") == F.max("shape"), F.min("shape")).alias("only_shape"),
    )


def _generalize_shape(text: Column) -> Column:
    """Numbers in ids grow longer over time, so their length is no part of the rule."""
    return regexp_replace(value_shape(text), "9+", "9")


def _suggest_column_rules(
    table: DataFrame, field: StructField, profile: Row, max_set_size: int
) -> Iterator[dict[str, object]]:
    yield {"rule_kind": ColumnExists.kind}
    if not profile.filled:
        return
    is_unique = profile.different == profile.filled
    if profile.filled == profile.rows:
        yield {"rule_kind": NotNull.kind}
    if is_unique and isinstance(field.dataType, (StringType, IntegralType)):
        yield {"rule_kind": Unique.kind}
    # With a NaN, which is the greatest number and lies in no range, this comparison is false.
    if profile.least is not None and profile.least <= profile.greatest:
        yield {
            "rule_kind": Between.kind,
            "min_value": profile.least,
            "max_value": profile.greatest,
        }
    if (
        isinstance(field.dataType, StringType)
        and profile.different <= max_set_size
        and not is_unique
    ):
        values = table.agg(sort_array(collect_set(column_named(field.name)))).first()[0]
        yield {"rule_kind": InSet.kind, "value_set": values}
    elif profile.only_shape is not None:
        pattern = "".join(
            _SHAPE_PATTERNS.get(mark) or re.escape(mark) for mark in profile.only_shape
        )
        yield {"rule_kind": Matches.kind, "regex_text": pattern}
