"""A Parquet dataset with a declared schema and retry-safe write operations.

Appends and in-place rewrites first stage their rows under ``_pending`` and write a ready marker. Any
run can then commit the change: every later write first commits the changes left by an interrupted
run. Readers skip directories that start with an underscore. A dataset supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from ordermill.functions.text import parent_folder
from ordermill.session import (
    get_core_count,
    get_small_file_settings,
    overriding,
    temporary_defaults,
    clone_session,
    run_concurrently,
)
from ordermill.sources.landing import file_stream_options
from ordermill.sources.storage import Storage
from ordermill.sources.tables import create_literal_table

# Optional column with a zero-based output file index. Within a partition, rows with the same index share a file.
FILE_NUMBER = "_file_number"

_READY = "_READY"
_APPEND = "append"
_REWRITE = "rewrite"

# Opening a file per partition has overhead even for few rows, so spread small writes across all cores.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
_STRING_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}

# Average load per task when FILE_NUMBER is used. An open file buffers at most one encoded row group.
_FILES_PER_TASK = 8
_ROWS_PER_TASK = 1_000_000
# Below this many open files, Spark uses concurrent writers instead of first sorting all of a task's rows.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 4 * _FILES_PER_TASK
}


class Dataset:
    """A Parquet dataset at ``path``, partitioned by ``partition_by``.

    To avoid small files, a write first shuffles rows by ``cluster_by``, which defaults to the partition
    columns; a skewed key is still split across tasks. Pass ``()`` to skip the shuffle when each task
    already covers only a few partitions. With ``sort_by``, files are instead range-partitioned and sorted
    by those columns to enable data skipping. In that case, ``()`` means the input is already
    range-partitioned and only needs sorting within each task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.cluster_by = (
            (*partition_by, *sort_by) if cluster_by is None else tuple(cluster_by)
        )
        self.sort_by = tuple(sort_by)

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read all rows. The declared schema also applies to partition columns and to an empty dataset."""
        return self._from_stored(self._scan())

    def read_or_empty(self) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the dataset does not exist."""
        return (
            self.read()
            if self.exists()
            else self._from_stored(create_literal_table(self.spark, [], self.schema))
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the dataset as a file stream. Only valid for append-only datasets."""
        # Micro-batches have partition columns last, even if the stream started before any partition existed.
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        schema = StructType(
            data_fields + [self.schema[name] for name in self.partition_by]
        )
        reader = self.spark.readStream.schema(schema).options(
            **file_stream_options(max_files_per_batch)
        )
        with self._listing():
            return self._from_stored(reader.parquet(self.path))

    def data_files(self) -> DataFrame:
        """List data files without opening them: ``path``, ``data_file``, ``length``, ``written_at``, partition."""
        with self._listing():
            files_df = self.spark.read.format("binaryFile").load(self.path)
        # Partition discovery finds no columns when the dataset has no files.
        partition_cols = {
            name: F.col(name) if name in files_df.columns else lit(None)
            for name in self.partition_by
        }
        typed_cols = (
            col.cast(self.schema[name].dataType).alias(name)
            for name, col in partition_cols.items()
        )
        return files_df.select(
            "path",
            data_file(),
            "length",
            F.col("modificationTime").alias("written_at"),
            *typed_cols,
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole dataset with ``df`` and return the row count."""
        return self.replace_and_count(df, total=lit(True))["total"]

    def replace_and_count(self, df: DataFrame, **conditions: Column) -> dict[str, int]:
        """Like ``replace``, but return the number of rows matching each named condition."""
        self._require_own_layout()
        return self._write_and_count(
            self._to_stored(df), self.path, "static", conditions
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``. Use this when a retry can recompute ``df``."""
        self.finish_pending()
        return self._write(self._to_stored(df), self.path, "dynamic")

    def rewrite_partitions(self, df: DataFrame) -> int:
        """Overwrite partitions with rows that were read from those same partitions.

        Spark deletes an old partition before it moves the new one in, so the rows are staged
        first to avoid data loss if the job fails between those steps.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to rewrite")
        self.finish_pending()
        stored_df = self._to_stored(df)
        staging_dir = self._storage.new_folder(self._pending, _REWRITE)
        stored_df.write.mode("append").parquet(staging_dir.path)
        self._storage.touch(f"{staging_dir.path}/{_READY}")
        row_count = self._write_staged(staging_dir.path, stored_df.schema)
        self._storage.move(f"{staging_dir.path}/{_READY}", f"{staging_dir.path}/_DONE")
        staging_dir.remove()
        return row_count

    @contextmanager
    def retiring_unwritten(self, partition_filter: Column) -> Iterator[None]:
        """Archive partitions matching ``partition_filter`` that the block does not overwrite, as no rows remain.

        Their directories move under ``_retired``, which readers ignore. An overwrite replaces a whole partition
        with newly named files, so checking one of its previous files shows whether it was overwritten.
        """
        previous_files = (
            self._one_file_per_folder(partition_filter) if self.exists() else {}
        )
        yield
        for partition_dir, file_path in previous_files.items():
            if self._storage.exists(file_path):
                archive_dir = self._storage.new_folder(
                    f"{self.path}/_retired", "partition"
                )
                self._storage.move(partition_dir, f"{archive_dir.path}/files")

    def append(self, df: DataFrame, change_id: str | None = None) -> int:
        """Append ``df`` as new files and return the row count. Idempotent for a given ``change_id``."""
        change_id = change_id or uuid.uuid4().hex
        if self.has_applied(change_id):
            return 0
        change_name = _get_append_folder_name(change_id)
        row_count = self._write(
            self._to_stored(df), f"{self._pending}/{change_name}", "static"
        )
        self._storage.touch(f"{self._pending}/{change_name}/{_READY}")
        self._finish(change_name)
        return row_count

    def has_applied(self, change_id: str) -> bool:
        """Commit pending changes, then return whether the append with this ID has been applied."""
        self.finish_pending()
        return self._storage.exists(
            f"{self._applied}/{_get_append_folder_name(change_id)}"
        )

    def finish_pending(self) -> None:
        """Commit the changes that an interrupted run marked ready. Partially staged changes are ignored."""
        for change_name in self._storage.names_in(self._pending):
            if self._storage.exists(f"{self._pending}/{change_name}/{_READY}"):
                self._finish(change_name)

    def _require_own_layout(self) -> None:
        """Validate the directory layout, so that an overwrite cannot delete unrelated data at a mistyped path."""
        allowed_prefixes = (
            "part-",
            "_",
            ".part-",
            "._",
            ".spark-",
            *(f"{name}=" for name in self.partition_by[:1]),
        )
        for name in self._storage.names_in(self.path):
            if not name.startswith(allowed_prefixes):
                raise ValueError(
                    f"{self.path} holds {name}, so it is not a dataset of this layout; it is left alone"
                )

    def _one_file_per_folder(self, partition_filter: Column) -> dict[str, str]:
        files_by_dir = (
            self.data_files()
            .filter(partition_filter)
            .groupBy(parent_folder(F.col("path")))
        )
        with temporary_defaults(self.spark, get_small_file_settings(self.spark)):
            return dict(files_by_dir.agg(F.min("path")).collect())

    def _finish(self, change_name: str) -> None:
        staging_path = f"{self._pending}/{change_name}"
        if change_name.startswith(_APPEND):
            # On an object store each move is a server-side copy, so run them concurrently.
            run_concurrently(
                self.spark,
                [
                    partial(self._storage.move, *move)
                    for move in self._moves(staging_path, self.path)
                ],
            )
        else:
            self._write_staged(
                staging_path, self.spark.read.parquet(staging_path).schema
            )
        self._storage.make_folder(self._applied)
        self._storage.move(staging_path, f"{self._applied}/{change_name}")

    def _moves(
        self, source: str, target: str, depth: int = 0
    ) -> Iterator[tuple[str, str]]:
        """Yield the moves that merge ``source`` into ``target``, keeping relative paths. File names are unique."""
        existing_names = (
            set(self._storage.names_in(target))
            if depth < len(self.partition_by)
            else set()
        )
        for name in self._storage.names_in(source):
            is_partition = "=" in name
            if is_partition and name in existing_names:
                yield from self._moves(
                    f"{source}/{name}", f"{target}/{name}", depth + 1
                )
            elif is_partition or not name.startswith(("_", ".")):
                yield f"{source}/{name}", f"{target}/{name}"

    def _write_staged(self, staging_path: str, schema: StructType) -> int:
        spark = (
            clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS)
            if FILE_NUMBER in schema.names
            else self.spark
        )
        return self._write(
            spark.read.schema(schema).parquet(staging_path), self.path, "dynamic"
        )

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> int:
        return self._write_and_count(df, path, overwrite_mode, {"rows": lit(True)})[
            "rows"
        ]

    def _write_and_count(
        self,
        df: DataFrame,
        path: str,
        overwrite_mode: str,
        conditions: Mapping[str, Column],
    ) -> dict[str, int]:
        if FILE_NUMBER in df.columns:
            df = self._dealt_by_file(df)
        elif self.sort_by:
            range_partitioned_df = (
                df.repartitionByRange(*self.cluster_by) if self.cluster_by else df
            )
            df = range_partitioned_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        elif self.cluster_by:
            df = df.hint("rebalance", *self.cluster_by)
        # Count after the shuffle: a final-stage task reports its metrics once, even if it is retried.
        observation = Observation()
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        writer = df.observe(observation, *count_exprs).write.partitionBy(
            *self.partition_by
        )
        write_settings = get_small_file_settings(self.spark) | (
            _SMALL_WRITE_SETTINGS if self.cluster_by else {}
        )
        with temporary_defaults(df.sparkSession, write_settings):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            ).parquet(path)
        return observation.get

    def _dealt_by_file(self, df: DataFrame) -> DataFrame:
        """Repartition by output file, sized by row and file counts. No task writes two files of one partition."""
        file_counts_df = df.groupBy(*self.partition_by, FILE_NUMBER).agg(
            count("*").alias("_rows")
        )
        min_tasks = greatest(
            count("*") / _FILES_PER_TASK,
            F.sum("_rows") / _ROWS_PER_TASK,
            F.max(FILE_NUMBER) + 1,
        )
        num_tasks = max(
            file_counts_df.agg(ceil(min_tasks)).first()[0], get_core_count(self.spark)
        )
        task_id = pmod(
            F.hash(struct(*self.partition_by)).cast("long") + F.col(FILE_NUMBER),
            lit(num_tasks),
        )
        return df.repartitionById(num_tasks, task_id.cast("int")).drop(FILE_NUMBER)

    def _to_stored(self, df: DataFrame) -> DataFrame:
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*typed_cols, *({FILE_NUMBER} & set(df.columns)))

    def _from_stored(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.select(*self.schema.names)

    def _scan(self) -> DataFrame:
        with self._listing():
            return self.spark.read.schema(self.schema).parquet(self.path)

    @contextmanager
    def _listing(self) -> Iterator[None]:
        """Disable partition type inference: '007' and '2025-01-05' stay strings unless the schema says otherwise."""
        with temporary_defaults(
            self.spark, get_small_file_settings(self.spark)
        ), overriding(self.spark, _STRING_PARTITION_SETTINGS):
            yield

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending"

    @property
    def _applied(self) -> str:
        return f"{self.path}/_applied"


def data_file() -> Column:
    """Return a scanned row's file name and parent directory name, which are stable when the dataset is moved."""
    return substring_index("_metadata.file_path", "/", -2).alias("data_file")


def _get_append_folder_name(change_id: str) -> str:
    """URL-encode the ID into a directory name. An unescaped '=' would make Spark treat it as a partition."""
    return f"{_APPEND}-{quote(change_id, safe='')}"
