"""Ingestion into the raw zone. Every parseable record is loaded; validation happens downstream."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from ordermill.operators.cleaning import cast_orders
from ordermill.operators.csv_files import (
    LOADED,
    QUARANTINED,
    parse_records_by_header,
    quarantine_ragged_records,
)
from ordermill.operators.joins import Lookup
from ordermill.operators.json_lines import parse_lines
from ordermill.plans.ledger import update_ledger
from ordermill.schema import (
    INT,
    ORDER_COLUMNS,
    STRING,
    TEXT_ORDER_SCHEMA,
    TIMESTAMP,
    struct_of,
)
from ordermill.session import (
    SMALL_PARTITION_SETTINGS,
    get_small_file_settings,
    temporary_defaults,
)
from ordermill.sources.datasets import Dataset
from ordermill.sources.landing import (
    read_csv_headers,
    read_csv_records,
    read_lines,
    read_order_csv,
    retry_on_column_overflow,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.storage import Storage, require_disjoint_paths
from ordermill.sources.zones import RawZone

log = logging.getLogger(__name__)

# The `_source_file` value for rows ingested directly from a DataFrame.
INLINE_SOURCE = "inline_sample"

CORRUPT_LINE_SCHEMA = struct_of(_source_file=STRING, line=STRING)
RECORD_SCHEMA = struct_of(
    TEXT_ORDER_SCHEMA,
    _ingested_at=TIMESTAMP,
    _source_file=STRING,
    field_count=INT,
    record_text=STRING,
    outcome=STRING,
)


@dataclass(frozen=True)
class LoadCounts:
    """Number of records loaded and quarantined by an ingestion run."""

    loaded: int
    quarantined: int


def with_audit_columns(orders: DataFrame, source: str | None = None) -> DataFrame:
    """Add an ingestion timestamp shared by all rows, and set ``_source_file`` to ``source`` if given."""
    timestamped = orders.withColumn("_ingested_at", current_timestamp())
    return (
        timestamped
        if source is None
        else timestamped.withColumn("_source_file", lit(source))
    )


def ingest_csv(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    split_files: bool = False,
    by_header: bool = False,
    feed_folders: bool = False,
) -> int:
    """Overwrite the raw zone with the CSV files currently in the landing folder and return the row count.

    Columns are mapped by position, or with ``by_header`` by the names in each file's header. Header mapping
    takes a second pass, but lets the quality gate detect which files are missing a column. With ``feed_folders``,
    subfolders are loaded too, and rows record the full source path because file names may not be unique.
    """
    require_disjoint_paths(spark, landing_path, raw_path)
    if split_files and by_header:
        raise ValueError("a file that is read by its header cannot be split")
    if not feed_folders and Storage(spark, landing_path).has_only_subfolders(
        landing_path
    ):
        raise ValueError(
            f"{landing_path} holds only subfolders, which are loaded only as feed folders"
        )

    def load() -> int:
        if by_header:
            orders = _read_by_header(spark, landing_path, feed_folders)
        else:
            orders = read_order_csv(spark, landing_path, split_files, feed_folders)
        return _overwrite_raw_zone(with_audit_columns(cast_orders(orders)), raw_path)

    return retry_on_column_overflow(spark, load)


def ingest_rows(orders: DataFrame, raw_path: str, source: str = INLINE_SOURCE) -> int:
    """Overwrite the raw zone with a DataFrame of orders and return the row count."""
    return _overwrite_raw_zone(
        with_audit_columns(cast_orders(orders.select(*ORDER_COLUMNS)), source), raw_path
    )


def ingest_json(
    spark: SparkSession, landing_path: str, raw_path: str, quarantine_path: str
) -> LoadCounts:
    """Overwrite the raw zone with the landing folder's JSON lines, and the quarantine with any corrupt lines."""
    require_disjoint_paths(spark, landing_path, raw_path, quarantine_path)
    parsed = materialize(parse_lines(read_lines(spark, landing_path)))
    is_corrupt = col("broken_line").isNotNull()
    loaded_count = _overwrite_raw_zone(
        with_audit_columns(parsed.filter(~is_corrupt)), raw_path
    )
    corrupt_lines = parsed.filter(is_corrupt).withColumnRenamed("broken_line", "line")
    quarantined_count = corrupt_lines_dataset(spark, quarantine_path).replace(
        corrupt_lines
    )
    log.info("quarantined %d lines in %s", quarantined_count, quarantine_path)
    return LoadCounts(loaded_count, quarantined_count)


def corrupt_lines_dataset(spark: SparkSession, path: str) -> Dataset:
    """Return the quarantine dataset written by ``ingest_json``."""
    return Dataset(spark, path, CORRUPT_LINE_SCHEMA, cluster_by=["_source_file"])


def ingest_by_header(
    spark: SparkSession, landing_path: str, records_path: str
) -> LoadCounts:
    """Load CSV files with schema drift as strings, quarantining records with the wrong field count.

    A single write produces the ``outcome=loaded`` and ``outcome=quarantined`` partitions under ``records_path``.
    """
    require_disjoint_paths(spark, landing_path, records_path)

    def load() -> dict[str, int]:
        return matched_records_dataset(spark, records_path).replace_and_count(
            with_audit_columns(
                quarantine_ragged_records(_read_by_header(spark, landing_path))
            ),
            loaded=col("outcome") == LOADED,
            quarantined=col("outcome") == QUARANTINED,
        )

    counts = retry_on_column_overflow(spark, load)
    log.info("loaded %(loaded)d records and quarantined %(quarantined)d", counts)
    return LoadCounts(**counts)


def matched_records_dataset(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset of loaded and quarantined records written by ``ingest_by_header``."""
    return Dataset(spark, path, RECORD_SCHEMA, ["outcome"], cluster_by=())


def append_new_files(batch: DataFrame, raw_path: str) -> DataFrame:
    """Append the batch to the raw zone's date partitions, skipping source files that are already ingested.

    Ingested files are looked up in the ledger, so cost scales with the batch rather than the zone. The append
    is idempotent and does not modify existing files. Returns the appended rows.
    """
    zone = RawZone(batch.sparkSession, raw_path)
    incoming_files, ingested_files = (
        df.select("_source_file").distinct() for df in (batch, update_ledger(zone))
    )
    new_files = Lookup(
        incoming_files.join(ingested_files, "_source_file", "left_anti"),
        ["_source_file"],
    )
    new_rows = new_files.join_onto(batch, "left_semi")
    if not new_files.is_empty:
        log.info("added %d rows to %s", zone.append(new_rows), raw_path)
        update_ledger(zone)
    return new_rows


def _read_by_header(
    spark: SparkSession, landing_path: str, feed_folders: bool = False
) -> DataFrame:
    # Headers are read eagerly, so the Spark settings applied for the later write do not cover this pass.
    with temporary_defaults(
        spark, SMALL_PARTITION_SETTINGS | get_small_file_settings(spark)
    ):
        headers = read_csv_headers(spark, landing_path, feed_folders)
        return parse_records_by_header(
            read_csv_records(spark, landing_path, feed_folders), headers
        )


def _overwrite_raw_zone(df: DataFrame, raw_path: str) -> int:
    row_count = RawZone(df.sparkSession, raw_path).replace(df)
    log.info("ingested %d rows into %s", row_count, raw_path)
    return row_count
