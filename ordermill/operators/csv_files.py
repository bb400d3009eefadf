"""Inspect and parse CSV files. ``files`` has one row per file with its ``file_text``; other columns pass through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from ordermill.functions.csv_text import parse_header, split_fields, split_records
from ordermill.functions.dates import parse_day
from ordermill.functions.numbers import INTEGER_PATTERN, SCIENTIFIC_PATTERN
from ordermill.functions.text import empty_to_null, matches_fully
from ordermill.operators.joins import Lookup
from ordermill.schema import MISSING_COLUMNS, ORDER_COLUMNS
from ordermill.session import ensure_min_parallelism

LOADED = "loaded"
QUARANTINED = "quarantined"

# One bit per type, narrowest first. A column's inferred type is the first whose bit is set for every value.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def detect_header_drift(
    files: DataFrame, expected: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Compare each file's header with the expected columns, without normalizing the names."""
    header = col("header")
    expected_header = lit(list(expected))
    status = (
        when(size(header) == 0, "empty")
        .when(header == expected_header, "exact")
        .when(sort_array(header) == sort_array(expected_header), "reordered")
        .otherwise("changed")
    )
    return _with_header(files).select(
        *_get_passthrough_columns(files),
        size(header).alias("field_count"),
        array_except(expected_header, header).alias("missing_columns"),
        F.filter(header, lambda name: ~name.isin(list(expected))).alias(
            "extra_columns"
        ),
        status.alias("header_status"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, falling back to 'string'."""
    # Keep the header record, with null fields, so that a header-only file still reports its columns.
    records = _explode_numbered_records(
        _with_header(ensure_min_parallelism(files))
    ).withColumn("fields", when(col("record_no") > 0, split_fields(col("record"))))
    cells = records.select(
        "*", posexplode("header").alias("index", "column_name")
    ).select(
        *_get_passthrough_columns(files),
        (col("index") + 1).alias("ordinal"),
        "column_name",
        empty_to_null(get("fields", "index")).alias("value"),
    )
    value = col("value")
    column_stats = cells.groupBy(
        *_get_passthrough_columns(files), "ordinal", "column_name"
    ).agg(
        count(value).alias("value_count"),
        bit_and(when(value.isNotNull(), _compatible_type_mask(trim(value)))).alias(
            "types"
        ),
    )
    candidates = (
        when(col("types").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return column_stats.withColumn(
        "inferred_type", coalesce(*candidates, lit("string"))
    ).drop("types")


def _compatible_type_mask(text: Column) -> Column:
    def build_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    integer_mask = (
        when(text.try_cast("int").isNotNull(), build_mask("int", "bigint", "double"))
        .when(text.try_cast("bigint").isNotNull(), build_mask("bigint", "double"))
        .otherwise(build_mask("double"))
    )
    return (
        when(text.isin("NaN", "Infinity", "-Infinity"), build_mask("double"))
        # Fast path: most values are IDs or words, and this comparison skips three regex matches for them.
        .when(text >= "A", 0)
        .when(matches_fully(text, INTEGER_PATTERN), integer_mask)
        .when(matches_fully(text, SCIENTIFIC_PATTERN), build_mask("double"))
        .when(parse_day(text).isNotNull(), build_mask("date"))
        .otherwise(0)
    )


def parse_records_by_header(
    records: DataFrame, headers: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Parse ``columns`` from each ``record`` using its file's ``header``, ignoring header case and padding.

    Also adds the record's ``field_count``, the header's ``width``, and the header's ``MISSING_COLUMNS``.
    """
    normalized_names = transform(
        parse_header(col("header")), lambda name: lower(trim(name))
    )
    missing_columns = array_join(array_except(lit(list(columns)), "names"), ",")
    layouts = headers.withColumn("names", normalized_names).select(
        "_source_file",
        "records",
        size("names").alias("width"),
        array(
            *(array_position("names", name).cast("int") - 1 for name in columns)
        ).alias("positions"),
        empty_to_null(missing_columns).alias(MISSING_COLUMNS),
    )
    with_layout = Lookup(layouts, ["_source_file"], "records").join_onto(records)
    return with_layout.withColumn("fields", split_fields(col("record"))).select(
        *records.columns,
        *(
            empty_to_null(get("fields", col("positions")[index])).alias(name)
            for index, name in enumerate(columns)
        ),
        size("fields").alias("field_count"),
        "width",
        MISSING_COLUMNS,
    )


def quarantine_ragged_records(
    records: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Add an ``outcome`` to each record returned by ``parse_records_by_header``.

    A record whose field count differs from the header's cannot be mapped to columns reliably. It is marked
    'quarantined', its columns are set to null, and the raw record is preserved in ``record_text``.
    """
    matches_header = col("field_count") == col("width")
    outcome_columns = {
        "outcome": when(matches_header, LOADED).otherwise(QUARANTINED),
        "record_text": when(~matches_header, col("record")),
    }
    return records.withColumns(
        {name: when(matches_header, col(name)) for name in columns} | outcome_columns
    )


def _get_passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "file_text"]


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", parse_header(col("file_text")))


def _explode_numbered_records(files: DataFrame) -> DataFrame:
    return files.select(
        *_get_passthrough_columns(files),
        posexplode(split_records(col("file_text"))).alias("record_no", "record"),
    )
