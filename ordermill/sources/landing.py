"""Readers for feed files in the landing zone. Every row includes its ``_source_file``.

This is the file name. With ``feed_folders``, subdirectories are read recursively and it is the full path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    from_csv,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StructType

from ordermill.functions.csv_text import get_field_at, quote_field
from ordermill.functions.text import empty_to_null
from ordermill.schema import ORDER_COLUMNS, STRING, struct_of
from ordermill.session import overriding

T = TypeVar("T")

# Spark's CSV reader preallocates maxColumns slots for every file, so start with a modest limit.
MAX_COLUMNS_SETTING = "spark.ordermill.csvFieldRoom"
_DEFAULT_MAX_COLUMNS = 65_536

# RFC 4180. When auto-detecting line endings, the reader rewrites a quoted CRLF and misreads files that mix
# LF and CRLF. So records end at LF, an empty CRLF line is skipped as a comment, and
# `_strip_line_ending_cr` removes the CR from a record's last field.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "comment": "\r",
}
# The reader puts a record's raw text in this column whenever its field count differs from the schema's.
_CORRUPT_RECORD_COLUMN = "_record"
_CORRUPT_RECORD_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": "false",
}


def read_order_csv(
    spark: SparkSession,
    path: str,
    split_files: bool = False,
    feed_folders: bool = False,
) -> DataFrame:
    """Read the seven order fields of every record by position, as strings.

    Each file is streamed by one task. ``split_files`` splits large files across tasks, and is only safe
    for feeds without multiline fields.
    """
    reader = spark.read.schema(_field_schema(ORDER_COLUMNS)).options(
        **_csv_options(spark)
    )
    records_df = reader.csv(
        path, multiLine=not split_files, recursiveFileLookup=feed_folders
    )
    return records_df.select(
        *_strip_line_ending_cr(ORDER_COLUMNS), _source_file(feed_folders)
    )


def stream_order_csv(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_order_csv``, but stream new files. Files must not change after they land."""
    reader = spark.readStream.schema(_field_schema(ORDER_COLUMNS)).options(
        **_csv_options(spark)
    )
    records_df = reader.options(**file_stream_options(max_files_per_batch)).csv(path)
    return records_df.select(*_strip_line_ending_cr(ORDER_COLUMNS), _source_file())


def file_stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    """Return stream options that accept late files. By default Spark skips files a week older than the newest."""
    batch_limit = (
        {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    )
    return {"maxFileAge": "36500d"} | batch_limit


def read_csv_records(
    spark: SparkSession, path: str, feed_folders: bool = False
) -> DataFrame:
    """Read the raw text of every ``record`` after the header. Files are streamed, so they can be any size."""
    return _read_raw_records(spark, path, feed_folders, skip_header=True)


def read_csv_headers(
    spark: SparkSession, path: str, feed_folders: bool = False
) -> DataFrame:
    """Return each file's raw ``header`` and its number of ``records``, including the header."""
    indexed_df = _read_raw_records(spark, path, feed_folders).withColumn(
        "place", monotonically_increasing_id()
    )
    return indexed_df.groupBy("_source_file").agg(
        min_by("record", "place").alias("header"), count("*").alias("records")
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with an inferred schema, for exploration. Inference reads the files twice and drops leading zeros."""
    schema = spark.read.csv(
        path, header=True, inferSchema=True, multiLine=True, escape='"'
    ).schema
    positional_names = [f"field_{index}" for index in range(len(schema))]
    raw_df = (
        spark.read.schema(_field_schema(positional_names))
        .options(**_csv_options(spark))
        .csv(path)
    )

    def parse_field(col: Column, data_type: DataType) -> Column:
        return (
            col
            if data_type == STRING
            else from_csv(col, f"value {data_type.simpleString()}").value
        )

    typed_cols = (
        parse_field(col, field.dataType)
        for col, field in zip(_strip_line_ending_cr(positional_names), schema)
    )
    return raw_df.select(*typed_cols).toDF(*schema.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n").select(
        _source_file(), F.col("value").alias("line")
    )


def retry_on_column_overflow(spark: SparkSession, load_fn: Callable[[], T]) -> T:
    """Run a CSV load, retrying with a higher ``maxColumns`` whenever a record exceeds the limit."""
    max_columns = _get_max_columns(spark)
    try:
        return load_fn()
    except Exception as error:
        if f"Index {max_columns} out of bounds for length {max_columns}" not in str(
            error
        ):
            raise
    with overriding(spark, {MAX_COLUMNS_SETTING: 16 * max_columns}):
        return retry_on_column_overflow(spark, load_fn)


def _get_max_columns(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_COLUMNS_SETTING, str(_DEFAULT_MAX_COLUMNS)))


def _csv_options(spark: SparkSession) -> dict[str, str]:
    return (
        _CSV_OPTIONS
        | _CORRUPT_RECORD_OPTIONS
        | {"maxColumns": str(_get_max_columns(spark))}
    )


def _field_schema(column_names: Sequence[str]) -> StructType:
    """Build a string schema with one extra field, so records that end within ``column_names`` keep their raw text."""
    return struct_of(
        **dict.fromkeys([*column_names, "_spare", _CORRUPT_RECORD_COLUMN], STRING)
    )


def _strip_line_ending_cr(column_names: Sequence[str]) -> list[Column]:
    """Strip a line ending's CR from the columns. The raw record is needed to distinguish it from a quoted CR."""
    raw_record = F.col(_CORRUPT_RECORD_COLUMN)

    def strip_cr(index: int, col: Column) -> Column:
        return (
            when(~col.endswith("\r") | raw_record.isNull(), col)
            .when(
                raw_record.contains('\r"'),
                empty_to_null(get_field_at(raw_record, index)),
            )
            .otherwise(empty_to_null(_drop_last_character(col)))
        )

    return [
        strip_cr(index, F.col(name)).alias(name)
        for index, name in enumerate(column_names)
    ]


def _read_raw_records(
    spark: SparkSession, path: str, feed_folders: bool, skip_header: bool = False
) -> DataFrame:
    reader = spark.read.schema(_field_schema([])).options(**_csv_options(spark))
    # A single-field record has no raw text, so its trailing CR is always treated as part of the line ending.
    single_field = coalesce("_spare", lit(""))
    rebuilt_record = quote_field(
        when(single_field.endswith("\r"), _drop_last_character(single_field)).otherwise(
            single_field
        )
    )
    records_df = reader.csv(path, header=skip_header, recursiveFileLookup=feed_folders)
    return records_df.select(
        _source_file(feed_folders),
        coalesce(_CORRUPT_RECORD_COLUMN, rebuilt_record).alias("record"),
    )


def _drop_last_character(col: Column) -> Column:
    return left(col, length(col) - 1)


def _source_file(full_path: bool = False) -> Column:
    """Return the decoded source file name or path. Spark reports both percent-encoded."""
    encoded = F.col("_metadata.file_path" if full_path else "_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded).alias("_source_file")
