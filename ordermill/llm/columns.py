"""Shared helpers for corpus operators: word tokenization and passing input columns through without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from ordermill.functions.rows import alias_columns

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PASSTHROUGH_COLUMN = "carried"


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def nest_columns(df: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Nest all input columns in a passthrough struct to avoid name collisions, and add ``working_columns``."""
    return df.select(
        struct("*").alias(PASSTHROUGH_COLUMN), *alias_columns(working_columns)
    )


def unnest_columns(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the passthrough columns and add ``result_columns``, replacing any with the same name (case-insensitive)."""
    columns = {
        name.lower(): col(PASSTHROUGH_COLUMN)[name].alias(name)
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return df.select(*columns.values())


def columns_by_name(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}
