"""Column expressions for strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_name(name))


def matches_fully(text: Column, pattern: str) -> Column:
    r"""Check whether a Java regex matches all of ``text``. Unlike ``$``, ``\z`` rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_in_null_safe(value: Column, choices: Iterable[object]) -> Column:
    """Check whether ``value`` is in ``choices``, where ``None`` matches null."""
    choices = list(choices)
    is_member = value.isin([choice for choice in choices if choice is not None])
    return is_member | value.isNull() if None in choices else is_member


def get_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true.

    Uses empty strings as placeholders because removing nulls with ``array_compact`` would disable codegen for the conditions.
    """
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(lit(""), *names), "")


def normalize_text(text: Column) -> Column:
    """Uppercase a string and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return upper(trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parent_folder(path: Column) -> Column:
    """Return the part of a path before the last slash, or an empty string if it has no slash."""
    basename = substring_index(path, "/", -1)
    return left(path, length(path) - length(basename) - 1)


def value_shape(text: Column) -> Column:
    """Return a format mask with ``9`` per digit, ``A`` per uppercase run and ``a`` per lowercase run."""
    digits_masked = translate(text, "012345678", "9" * 9)
    return regexp_replace(regexp_replace(digits_masked, "[A-Z]+", "A"), "[a-z]+", "a")
