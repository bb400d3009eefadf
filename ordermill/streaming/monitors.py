"""Streaming ingestion monitors. State grows with elapsed time and the number of feeds, not with row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, window

from ordermill.operators.loads import feed_folder
from ordermill.quality.evaluation import has_no_violations, build_violation_aggregates
from ordermill.quality.suites import BASIC_SUITE
from ordermill.schema import BIGINT, BOOLEAN, STRING, TIMESTAMP, struct_of
from ordermill.session import SMALL_PARTITION_SETTINGS, temporary_defaults
from ordermill.sources.snapshots import SnapshotTable
from ordermill.streaming.runner import StreamConfig

_WINDOW_CHECKS = {
    "null_key_rows": BASIC_SUITE["required_keys"],
    "bad_quantity_rows": BASIC_SUITE["positive_quantity"],
    "bad_price_rows": BASIC_SUITE["positive_unit_price"],
}
WINDOW_SCHEMA = struct_of(
    slot_start=TIMESTAMP,
    row_count=BIGINT,
    **dict.fromkeys(_WINDOW_CHECKS, BIGINT),
    passed=BOOLEAN,
)
PERIOD_SCHEMA = struct_of(
    feed_folder=STRING, first_load=TIMESTAMP, last_load=TIMESTAMP, row_count=BIGINT
)

# Merge sessions within each partition first, so a skewed feed shuffles sessions instead of rows.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class WindowedQualityMonitor:
    """Runs the basic quality checks per tumbling window of ingestion time. Late rows update their window."""

    def __init__(
        self, spark: SparkSession, path: str, window_duration: str = "5 minutes"
    ):
        self.slot = window_duration
        self._slots = SnapshotTable(spark, path, WINDOW_SCHEMA)

    def follow(self, raw_df: DataFrame, config: StreamConfig) -> None:
        """Update the window metrics after each micro-batch of raw orders."""
        counts_df = raw_df.groupBy(window("_ingested_at", self.slot)).agg(
            *build_violation_aggregates(_WINDOW_CHECKS)
        )
        windows_df = counts_df.withColumns(
            {
                "slot_start": col("window.start"),
                "passed": has_no_violations(_WINDOW_CHECKS),
            }
        )
        config.publish_to(
            self._slots, windows_df, lambda batch_df, _: batch_df, "complete"
        )

    def read(self) -> DataFrame:
        """Return each non-empty window with its violation counts and ``passed`` flag."""
        return self._slots.read()


class FeedSessionMonitor:
    """Tracks delivery sessions per feed. Inactivity longer than ``gap`` ends a session; a late row can merge two."""

    def __init__(self, spark: SparkSession, path: str, gap: str = "48 hours"):
        self.gap = gap
        self._periods = SnapshotTable(spark, path, PERIOD_SCHEMA)

    def follow(self, raw_df: DataFrame, config: StreamConfig) -> None:
        """Update the sessions after each micro-batch of raw orders."""
        sessions_df = (
            raw_df.select(feed_folder(), "_ingested_at")
            .groupBy("feed_folder", session_window("_ingested_at", self.gap))
            .agg(
                F.min("_ingested_at").alias("first_load"),
                F.max("_ingested_at").alias("last_load"),
                count("*").alias("row_count"),
            )
        )
        # Keep partitions small: tasks count and sort distinct ingestion times (up to one per row) before merging.
        with temporary_defaults(raw_df.sparkSession, SMALL_PARTITION_SETTINGS):
            config.publish_to(
                self._periods,
                sessions_df,
                lambda batch_df, _: batch_df,
                "complete",
                _LOCAL_SESSION_MERGE_SETTINGS,
            )

    def read(self) -> DataFrame:
        """Return all sessions, including each feed's latest, still-open session."""
        return self._periods.read()
