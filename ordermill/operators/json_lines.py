"""Strict parsing of orders from JSON Lines.

Spark's JSON reader coerces numbers to strings, accepts single quotes and ignores trailing content
after an object. Here, invalid syntax marks the line as malformed, and a field of the wrong type becomes
null instead of being coerced. Fields are parsed as variants to determine their JSON type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, VariantType

from ordermill.functions.numbers import SCIENTIFIC_PATTERN
from ordermill.functions.rows import with_columns_once
from ordermill.functions.text import matches_fully
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA, STRING, struct_of

_NUMBER_TYPES = {"quantity": ["BIGINT"], "unit_price": ["BIGINT", "DECIMAL", "DOUBLE"]}
_JSON_SCHEMA = struct_of(
    **{
        name: VariantType() if name in _NUMBER_TYPES else STRING
        for name in ORDER_COLUMNS
    }
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITE_SPACE = " \t\r"
# Matches the text Spark produces when it coerces a non-string JSON value to a string.
_RENDERED_VALUE_PATTERN = rf'(?s)[\[{{"].*|true|false|{SCIENTIFIC_PATTERN}'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` once.

    A line with exactly one complete JSON object yields the order columns. Any other is preserved in ``broken_line``.
    """
    # Wrap the line in an array so trailing content causes a parse error or an extra element. End the array
    # with a random sentinel so that a line cannot close it early without being detected.
    sentinel = uuid.uuid4().hex
    json_array = concat(lit("["), "line", lit(f',{{"order_id":"{sentinel}"}}]'))
    non_blank = lines.filter(btrim("line", lit(_WHITE_SPACE)) != "")
    parsed = with_columns_once(
        non_blank,
        {
            "elements": from_json(
                json_array, ArrayType(_JSON_SCHEMA), _STRICT_JSON_OPTIONS
            )
        },
    )
    objects = parsed.withColumn(
        "members", when(get("elements", 1)["order_id"] == sentinel, get("elements", 0))
    )
    return objects.select(
        *lines.drop("line").columns,
        *(_extract_field(name).alias(name) for name in ORDER_COLUMNS),
        when(col("members").isNull(), col("line")).alias("broken_line"),
    )


def _extract_field(name: str) -> Column:
    value = col("members")[name]
    if name in _NUMBER_TYPES:
        return when(
            _json_type(value).isin(_NUMBER_TYPES[name]),
            value.try_cast(ORDER_SCHEMA[name].dataType),
        )
    # Reparse only the rare strings that may have been coerced, to check their original JSON type.
    as_variant = from_json("line", struct_of(**{name: VariantType()}))[name]
    return when(~matches_fully(value, _RENDERED_VALUE_PATTERN), value).when(
        _json_type(as_variant) == "STRING", value
    )


def _json_type(variant: Column) -> Column:
    return substring_index(schema_of_variant(variant), "(", 1)
