"""Helpers for reading tables by name and creating DataFrames from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet table ``name`` from ``base_dir``. An explicit schema avoids the job that reads a footer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow avoids starting Python workers on the executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
