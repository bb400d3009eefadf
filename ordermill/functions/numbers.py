"""Numeric parsing expressions. Unparseable strings return null regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring_index, trim, when

from ordermill.functions.text import matches_fully

# Spark's casts also accept values such as "1d", "0x1p3" and "inf", so validate with a regex before casting.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def is_positive_finite(number: Column) -> Column:
    """Check that a number is positive and finite, using plain comparisons to allow Parquet predicate pushdown."""
    return (number > 0) & (number < math.inf)


def parse_quantity(text: Column) -> Column:
    """Parse a plain decimal string as a 32-bit integer, truncating toward zero.

    The string is truncated before casting because going through a double would round 0.99999999999999999 up.
    """
    trimmed = trim(text)
    integer_part = substring_index(trimmed, ".", 1)
    number = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return when(matches_fully(trimmed, DECIMAL_PATTERN), number)


def parse_price(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a finite double."""
    trimmed = trim(text)
    return finite_or_null(
        when(matches_fully(trimmed, SCIENTIFIC_PATTERN), trimmed.try_cast("double"))
    )


def to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places so that rankings do not depend on summation order."""
    return F.round(amount, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
