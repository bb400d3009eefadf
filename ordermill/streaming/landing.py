"""Exactly-once streaming ingestion of landing files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.rows import union_by_name
from ordermill.operators.cleaning import cast_orders, prepare_orders
from ordermill.operators.joins import Lookup
from ordermill.plans.ingest import with_audit_columns
from ordermill.quality.evaluation import validate_groups
from ordermill.quality.rules import Suite
from ordermill.quality.suites import BASIC_SUITE
from ordermill.schema import (
    BIGINT,
    BOOLEAN,
    ENRICHED_SCHEMA,
    RAW_SCHEMA,
    STRING,
    struct_of,
)
from ordermill.session import run_concurrently
from ordermill.sources.datasets import Dataset
from ordermill.sources.landing import stream_order_csv
from ordermill.sources.zones import RawZone, enriched_orders_dataset
from ordermill.streaming.runner import StreamConfig

FILE_RESULT_SCHEMA = struct_of(_source_file=STRING, row_count=BIGINT, passed=BOOLEAN)


def stream_landing(
    spark: SparkSession, landing_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of typed records from newly landed CSV files, with audit columns."""
    return with_audit_columns(
        cast_orders(stream_order_csv(spark, landing_path, max_files_per_batch))
    )


def ingest_stream(records_df: DataFrame, raw_path: str, config: StreamConfig) -> None:
    """Incrementally append a stream of landing records to the raw zone, avoiding a full reload."""
    config.append_to(RawZone(records_df.sparkSession, raw_path), records_df)


class FileQualityGate:
    """Validates each incoming file as a unit, so a failing file does not block the others.

    Writes three datasets under ``path``: ``orders`` from passing files, ``quarantine`` for records from
    failing files, and ``verdicts`` for per-file results. A file never spans batches, so no state is needed.
    """

    def __init__(self, spark: SparkSession, path: str, suite: Suite = BASIC_SUITE):
        self.suite = suite
        self.orders = enriched_orders_dataset(
            spark, f"{path}/orders", struct_of(ENRICHED_SCHEMA, _source_file=STRING)
        )
        self.quarantine = Dataset(
            spark, f"{path}/quarantine", RAW_SCHEMA, cluster_by=["_source_file"]
        )
        self.verdicts = Dataset(spark, f"{path}/verdicts", FILE_RESULT_SCHEMA)

    def follow(self, records_df: DataFrame, config: StreamConfig) -> None:
        """Validate and write each micro-batch from ``stream_landing``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Persist the batch so that its files are parsed once for all three writes.
            batch_df.persist()
            try:
                self.admit(batch_df, config.change_id(batch_id))
            finally:
                batch_df.unpersist()

        def is_written(batch_id: int) -> bool:
            outputs = (self.orders, self.quarantine, self.verdicts)
            return all(
                output.has_applied(config.change_id(batch_id)) for output in outputs
            )

        config.for_each_batch(records_df, write_batch, is_written)

    def admit(self, records_df: DataFrame, change_id: str) -> None:
        """Validate and write one batch of complete files. A retry writes only the outputs that are still missing."""
        results_df = validate_groups(records_df, self.suite, ["_source_file"]).select(
            *FILE_RESULT_SCHEMA.names
        )
        results_lookup = Lookup(results_df, ["_source_file"])
        flagged_df = results_lookup.join_onto(records_df)
        append_tasks = [
            partial(
                self.orders.append,
                prepare_orders(flagged_df.filter("passed"), keep=["_source_file"]),
                change_id,
            ),
            partial(
                self.quarantine.append, flagged_df.filter(~col("passed")), change_id
            ),
            partial(self.verdicts.append, results_lookup.table, change_id),
        ]
        run_concurrently(records_df.sparkSession, append_tasks)

    def read(self) -> DataFrame:
        """Return each file's validation result with its stored row count and revenue."""
        combined_df = union_by_name(
            self.verdicts.read_or_empty(),
            self.orders.read_or_empty().select("_source_file", "revenue"),
        )
        return combined_df.groupBy("_source_file").agg(
            F.sum("row_count").alias("record_count"),
            bool_and("passed").alias("passed"),
            count("revenue").alias("stored_rows"),
            sum_or_zero("revenue").alias("stored_revenue"),
        )
