"""Compaction of the small files that frequent loads create in the raw zone."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from ordermill.operators.joins import Lookup
from ordermill.sources.datasets import FILE_NUMBER, Dataset
from ordermill.sources.zones import RawZone

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_raw(
    spark: SparkSession, raw_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact the raw zone's date partitions and return the number of rows rewritten."""
    return compact(RawZone(spark, raw_path).as_stored(), target_file_bytes)


def compact(dataset: Dataset, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions that have at least twice the target file count for their size. Row data is unchanged.

    A large partition is distributed across one task per output file. If a run is interrupted,
    the next run completes the pending rewrite first.
    """
    dataset.finish_pending()
    partition_columns = dataset.partition_by
    partition_stats = (
        dataset.data_files()
        .groupBy(*partition_columns)
        .agg(
            count("*").alias("files"),
            ceil(F.sum("length") / target_file_bytes).alias("files_wanted"),
        )
    )
    is_fragmented = col("files") >= 2 * col("files_wanted")
    fragmented = Lookup(
        partition_stats.filter(is_fragmented), partition_columns, partitions=count("*")
    )
    if fragmented.is_empty:
        return 0
    # Hash the row's file position instead of using a random value, so a retried task gets the same rows.
    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    rows = fragmented.join_onto(dataset.read().withColumn("place", position_hash))
    row_count = dataset.rewrite_partitions(
        rows.withColumn(FILE_NUMBER, pmod("place", "files_wanted"))
    )
    log.info(
        "compacted %d rows in %d partitions of %s",
        row_count,
        fragmented.measures["partitions"],
        dataset.path,
    )
    return row_count
