"""Data quality rule types.

Bounds are inclusive, and ``None`` means unbounded. A single violation fails a rule. Nulls violate
only the rules that explicitly check for nulls.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from ordermill.functions.text import column_named, matches_fully, normalize_text

TABLE_LEVEL = "table-level"


class Rule(ABC):
    """A constraint that a table must satisfy. ``kind`` identifies the rule type in reports and stored suites."""

    kind: ClassVar[str]
    column_type: ClassVar[type[DataType]] = DataType

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the rule checks."""
        return ()

    @property
    def subject(self) -> str:
        """The column label shown for this rule in reports."""
        return ", ".join(self.columns) or TABLE_LEVEL

    def fits(self, schema: StructType) -> bool:
        """Return whether the schema has the rule's columns, matched by exact name, with compatible types."""
        types = {field.name: field.dataType for field in schema}
        return all(
            isinstance(types.get(name), self.column_type) for name in self.columns
        )


# A suite maps names to rules; reports and quarantine reasons use those names.
Suite = Mapping[str, Rule]


@dataclass(frozen=True)
class ColumnRule(Rule):
    """A rule that checks a single column."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


class TableRule(Rule):
    """A rule evaluated against the table as a whole."""

    def fits(self, schema: StructType) -> bool:
        return True

    @abstractmethod
    def holds(self, schema: StructType, row_count: int) -> bool:
        """Return whether a table with this schema and row count satisfies the rule."""


class RowRule(Rule):
    """A rule evaluated independently for each row."""

    @abstractmethod
    def violated(self) -> Column:
        """Return a predicate that is true for rows that violate the rule, and false or null otherwise."""


@dataclass(frozen=True)
class RowCount(TableRule):
    """Requires the row count to be within the bounds."""

    kind = "row_count"
    min_value: float | None = None
    max_value: float | None = None

    def holds(self, schema: StructType, row_count: int) -> bool:
        meets_minimum = self.min_value is None or row_count >= self.min_value
        return meets_minimum and (self.max_value is None or row_count <= self.max_value)


@dataclass(frozen=True)
class ColumnExists(ColumnRule, TableRule):
    """Requires a column with exactly this name."""

    kind = "column_exists"

    def holds(self, schema: StructType, row_count: int) -> bool:
        return self.column in schema.names


@dataclass(frozen=True)
class Unique(ColumnRule):
    """Requires unique values. Every occurrence of a duplicate value is a violation, including the first."""

    kind = "unique"


@dataclass(frozen=True)
class NotNull(ColumnRule, RowRule):
    """Requires non-null values. Empty strings are allowed."""

    kind = "not_null"

    def violated(self) -> Column:
        return column_named(self.column).isNull()


@dataclass(frozen=True)
class AllPresent(RowRule):
    """A multi-column ``NotNull`` that counts each violating row once."""

    kind = "all_present"
    required: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required

    def violated(self) -> Column:
        return reduce(or_, (column_named(name).isNull() for name in self.required))


@dataclass(frozen=True)
class Between(ColumnRule, RowRule):
    """Requires values to be within the bounds. NaN is always a violation, even for an unbounded range."""

    kind = "between"
    column_type = NumericType
    min_value: float | None = None
    max_value: float | None = None

    def violated(self) -> Column:
        value = column_named(self.column)
        return (
            isnan(value.cast("double"))
            | (value < lit(self.min_value))
            | (value > lit(self.max_value))
        )


@dataclass(frozen=True)
class Positive(ColumnRule, RowRule):
    """Requires values greater than zero. NaN is not a violation."""

    kind = "positive"
    column_type = NumericType

    def violated(self) -> Column:
        return column_named(self.column) <= 0


@dataclass(frozen=True)
class Matches(ColumnRule, RowRule):
    """Requires the entire value to match the Java regex ``pattern``."""

    kind = "regex"
    column_type = StringType
    pattern: str

    def violated(self) -> Column:
        return ~matches_fully(column_named(self.column), self.pattern)


@dataclass(frozen=True)
class InSet(ColumnRule, RowRule):
    """Requires each value to be one of ``values``.

    With ``normalize``, text is first normalized as it is during cleaning, so raw data can be validated.
    """

    kind = "in_set"
    column_type = StringType
    values: tuple[str, ...]
    normalize: bool = False

    def violated(self) -> Column:
        value = column_named(self.column)
        return value.isNotNull() & ~(
            normalize_text(value) if self.normalize else value
        ).isin(list(self.values))


@dataclass(frozen=True)
class InvalidRule(Rule):
    """A placeholder for a malformed stored rule, so that it is reported instead of skipped."""

    kind = "unusable"
    reason: str

    def fits(self, schema: StructType) -> bool:
        return False
