"""Helpers for running Python functions inside Spark tasks in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows contain whole documents, so cap the row count and text size held as Python objects at any one time.
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 16 * 1024 * 1024


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using Arrow batches for transfer to and from Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(_iter_rows(batches))):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, func: Callable[[int, list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by the first column and call ``func`` with each key and its rows, excluding the key column.

    Each group must fit in memory. Unlike ``applyInArrow``, this does not open a stream per group,
    so it scales to millions of tiny groups.
    """

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            yield from func(key, [row[1:] for row in group])

    key_column = df.columns[0]
    return map_partitions(
        df.repartition(key_column).sortWithinPartitions(key_column),
        process_groups,
        schema,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _MAX_BATCH_ROWS).columns
                )
            )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if len(batch) == _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
