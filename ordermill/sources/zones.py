"""The data lake zones for orders: landing, raw, validated and curated."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, split, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ordermill.functions.dates import parse_day
from ordermill.functions.rows import explode_records
from ordermill.functions.text import (
    column_named,
    empty_to_null,
    matches_fully,
    get_true_condition_names,
)
from ordermill.schema import (
    MISSING_COLUMNS,
    CATEGORY_SUMMARY_SCHEMA,
    CUSTOMER_SUMMARY_SCHEMA,
    ENRICHED_SCHEMA,
    ORDER_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STRING,
    struct_of,
)
from ordermill.session import (
    SMALL_PARTITION_SETTINGS,
    get_small_file_settings,
    temporary_defaults,
)
from ordermill.sources.datasets import Dataset, data_file

_PARTITION_SAFE_PATTERN = "[0-9A-Za-z ./:-]{0,40}"
_UNPARTITIONED_DATE = "_unfiled_date"


@dataclass(frozen=True)
class ZonePaths:
    """The paths of the four zones."""

    landing: str
    raw: str
    validated: str
    curated: str

    @classmethod
    def under(cls, root: str) -> ZonePaths:
        """Return the default layout, with one directory per zone under ``root``."""
        root = root.rstrip("/")
        return cls(
            f"{root}/landing", f"{root}/raw", f"{root}/validated", f"{root}/curated"
        )


class RawZone(Dataset):
    """Raw orders with their audit columns, partitioned by the ``order_date`` string.

    No rows are rejected here, so a date can be any string. A value that is unsafe as a directory name,
    such as long free text, goes to the null partition and is preserved in a data column.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = struct_of(
            RAW_SCHEMA, **{_UNPARTITIONED_DATE: STRING, MISSING_COLUMNS: STRING}
        )
        super().__init__(spark, path, schema, ["order_date"])

    @staticmethod
    def folder_of(order_date: Column) -> Column:
        """Return the partition value for ``order_date``."""
        return when(
            matches_fully(order_date, _PARTITION_SAFE_PATTERN),
            empty_to_null(order_date),
        )

    def read_folders(self, partition_filter: Column) -> DataFrame:
        """Read the ``order_date`` partitions matching ``partition_filter``, pruning all others."""
        return self._from_stored(self._scan().filter(partition_filter))

    def read_days(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read orders from ``start_date`` to ``end_date``, inclusive. Malformed dates never match."""
        return self.read_folders(
            parse_day(col("order_date")).between(start_date, end_date)
        )

    def read_written_since(self, timestamp: Column) -> DataFrame:
        """Read only the files modified at or after ``timestamp``, adding a ``data_file`` column."""
        recent_df = self._scan().filter(
            col("_metadata.file_modification_time") >= timestamp
        )
        return self._from_stored(recent_df.select("*", data_file()))

    def examine(self, columns: Collection[str]) -> tuple[DataFrame, DataFrame | None]:
        """Return ``read_as_found`` and, if ``columns`` are given, ``missing_columns``, inferring the schema once."""
        scan_df = self._scan_as_found()
        return self.read_as_found(scan_df), (
            self.missing_columns(columns, scan_df) if columns else None
        )

    def read_as_found(self, scan_df: DataFrame | None = None) -> DataFrame:
        """Read the zone with the schema inferred from its files, for schema validation."""
        stored_df = self._scan_as_found() if scan_df is None else scan_df
        if "order_date" in stored_df.columns:
            stored_df = stored_df.withColumn(
                "order_date", col("order_date").cast("string")
            )
        return self._from_stored(stored_df)

    def missing_columns(
        self, columns: Collection[str], scan_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``file`` and ``column_name`` for each of ``columns`` that is in the zone but missing from a file.

        This covers source files whose header omitted the column and Parquet files written without it. The latter
        are detected by a sentinel default that no real row has, so Parquet statistics rule out the other files.
        """
        actual_schema = (self._scan_as_found() if scan_df is None else scan_df).schema
        data_columns = set(columns) - {
            name.partition("=")[0] for name in self._storage.names_in(self.path)
        }
        sentinels = {
            field.name: _generate_sentinel_value(field.dataType)
            for field in actual_schema
            if field.name in data_columns
        }
        missing_conditions = {
            name: column_named(name) == sentinel
            for name, sentinel in sentinels.items()
            if sentinel
        }
        fields = [
            _with_default(field, sentinels.get(field.name)) for field in actual_schema
        ]
        with self._listing():
            stored_df = self.spark.read.schema(StructType(fields)).parquet(self.path)

        has_missing_column = reduce(or_, missing_conditions.values(), lit(False))
        missing_by_file = [
            {
                "file": col("_metadata.file_path"),
                "names": get_true_condition_names(missing_conditions),
            }
        ]
        if MISSING_COLUMNS in actual_schema.names:
            has_missing_column |= col(MISSING_COLUMNS).isNotNull()
            missing_by_file.append(
                {"file": col("_source_file"), "names": split(MISSING_COLUMNS, ",")}
            )
        files_df = (
            stored_df.filter(has_missing_column)
            .select(explode_records(missing_by_file))
            .distinct()
        )
        return files_df.select("file", explode("names").alias("column_name")).filter(
            col("column_name").isin(*columns)
        )

    def replace_sources(
        self,
        without_them: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
        folders: Column,
        shuffles: bool = True,
    ) -> None:
        """In the partitions matching ``folders``, filter existing rows with ``without_them`` and add ``rows``.

        Pass ``shuffles=False`` if ``without_them`` does not shuffle. The retained rows are then still clustered
        by date and only the new rows are rebalanced, so a partition may gain a file, as in an append.
        """
        dataset = Dataset(
            self.spark,
            self.path,
            self.schema,
            self.partition_by,
            cluster_by=None if shuffles else (),
        )
        dataset.finish_pending()
        new_df = (
            self._to_stored(rows)
            if shuffles
            else self._to_stored(rows).hint("rebalance", *self.partition_by)
        )
        with dataset.retiring_unwritten(folders), temporary_defaults(
            self.spark, SMALL_PARTITION_SETTINGS | get_small_file_settings(self.spark)
        ):
            retained_df = without_them(dataset.read_or_empty().filter(folders))
            dataset.rewrite_partitions(retained_df.unionByName(new_df))

    def as_stored(self) -> Dataset:
        """Return the underlying dataset without handling of unsafe dates, for jobs that only change file layout."""
        return Dataset(self.spark, self.path, self.schema, self.partition_by)

    def _scan_as_found(self) -> DataFrame:
        """Scan with the schema inferred from one file, falling back to schema merging if an order column is missing."""
        try:
            with self._listing():
                stored_df = self.spark.read.parquet(self.path)
                if not set(ORDER_COLUMNS) <= set(stored_df.columns):
                    stored_df = self.spark.read.parquet(self.path, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self._scan()
        return stored_df

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        order_date = col("order_date").cast("string")
        storage_cols = {
            "order_date": self.folder_of(order_date),
            _UNPARTITIONED_DATE: when(
                ~matches_fully(order_date, _PARTITION_SAFE_PATTERN), order_date
            ),
            MISSING_COLUMNS: (
                col(MISSING_COLUMNS) if MISSING_COLUMNS in rows.columns else lit(None)
            ),
        }
        return super()._to_stored(rows.withColumns(storage_cols))

    def _from_stored(self, stored_df: DataFrame) -> DataFrame:
        if _UNPARTITIONED_DATE in stored_df.columns:
            stored_df = stored_df.withColumn(
                "order_date", coalesce("order_date", _UNPARTITIONED_DATE)
            )
        stored_df = stored_df.drop(_UNPARTITIONED_DATE, MISSING_COLUMNS)
        declared_columns = [name for name in RAW_COLUMNS if name in stored_df.columns]
        return stored_df.select(
            *declared_columns,
            *(
                column_named(name)
                for name in stored_df.columns
                if name not in declared_columns
            ),
        )


def _generate_sentinel_value(data_type: DataType) -> str | int | None:
    """Return a random sentinel far outside real order values, or None for a type that no order column uses."""
    if isinstance(data_type, StringType):
        return f"\ufffd{uuid.uuid4().hex}"
    return (
        random.randrange(-(2**31), -(2**30))
        if isinstance(data_type, (IntegerType, LongType, DoubleType))
        else None
    )


def _with_default(field: StructField, default: str | int | None) -> StructField:
    """Return ``field`` with the default value that Spark uses when a file lacks the column."""
    return StructField(
        field.name,
        field.dataType,
        metadata={"EXISTS_DEFAULT": repr(default)} if default else None,
    )


def enriched_orders_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType = ENRICHED_SCHEMA,
    gather_months: bool = True,
) -> Dataset:
    """Return the dataset of valid orders, partitioned by year and month.

    With ``gather_months=False``, writes skip the shuffle and each task writes one file per month in its input.
    """
    return Dataset(
        spark,
        path,
        schema,
        ["order_year", "order_month"],
        cluster_by=None if gather_months else (),
    )


class ValidatedZone:
    """Validated, enriched orders and their monthly customer and category summaries."""

    def __init__(self, spark: SparkSession, path: str, gather_months: bool = True):
        self.orders = enriched_orders_dataset(
            spark, f"{path}/orders", gather_months=gather_months
        )
        self.customer_summary = Dataset(
            spark, f"{path}/customer_summary", CUSTOMER_SUMMARY_SCHEMA, ["order_month"]
        )
        self.category_summary = Dataset(
            spark, f"{path}/category_summary", CATEGORY_SUMMARY_SCHEMA, ["order_month"]
        )

    def datasets(self) -> dict[str, Dataset]:
        """Return the three datasets, keyed by published name."""
        return {
            "orders": self.orders,
            "customer_summary": self.customer_summary,
            "category_summary": self.category_summary,
        }
