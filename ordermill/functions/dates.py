"""Date expressions that are independent of the session time zone and ANSI mode."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    struct,
    substring,
    unix_seconds,
    when,
)

from ordermill.functions.text import matches_fully

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Date formats known to occur in source feeds.
DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")

_SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date in the years 1 to 9999, returning null if it is invalid."""
    return when(
        matches_fully(text, "(?!0000)" + ISO_DATE_PATTERN), text.try_cast("date")
    )


def parse_month(text: Column) -> Column:
    """Return the yyyy-MM prefix of a date string accepted by ``parse_day``, otherwise null."""
    return when(parse_day(text).isNotNull(), substring(text, 1, 7))


def extract_year(month: Column) -> Column:
    """Extract the year from a yyyy-MM string."""
    return substring(month, 1, 4).cast("int")


def to_month_index(month: Column) -> Column:
    """Convert a yyyy-MM string to an integer index in which consecutive months differ by one."""
    return extract_year(month) * 12 + substring(month, 6, 2).cast("int") - 1


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def to_utc_month(instant: Column) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_day(instant).cast("string"), 1, 7)


def parse_known_format(text: Column) -> Column:
    """Return a struct of the detected date format (``form``) and the date as a yyyy-MM-dd string (``iso_text``).

    Returns null if none of ``DATE_FORMATS`` matches. Use ``parse_day`` to check that the date is valid.
    """
    return coalesce(*(_parse_format(text, date_format) for date_format in DATE_FORMATS))


def _parse_format(text: Column, date_format: str) -> Column:
    pattern = re.sub("[yMd]", "[0-9]", re.escape(date_format))
    date_parts = [
        substring(text, date_format.index(token) + 1, len(token))
        for token in ("yyyy", "MM", "dd")
    ]
    parsed = struct(
        lit(date_format).alias("form"), concat_ws("-", *date_parts).alias("iso_text")
    )
    return when(matches_fully(text, pattern), parsed)
