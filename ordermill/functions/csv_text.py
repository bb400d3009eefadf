"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader applies one schema to every file, which hides per-file headers and
per-record field counts. These expressions expose both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD = rf"(?!\A{_BYTE_ORDER_MARK})(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(file_text: Column) -> Column:
    """Split a file into records, preserving quotes and dropping the BOM, line terminators and empty lines."""
    return regexp_extract_all(file_text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    return when(
        record.contains('"'), transform(_extract_quoted_fields(record), _unquote)
    ).otherwise(split(record, ","))


def get_field_at(record: Column, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null. Unlike ``split_fields``, this supports codegen."""
    return _unquote(get(_extract_quoted_fields(record), index))


def quote_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if it is empty or contains a quote, comma or line break."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'\A\z|[",\r\n]'), quoted).otherwise(value)


def parse_header(file_text: Column) -> Column:
    """Return the fields of the first record, or an empty array if the file has no records."""
    header = regexp_extract(file_text, _RECORD, 0)
    return when(header != "", split_fields(header)).otherwise(
        array().cast("array<string>")
    )


def _extract_quoted_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
