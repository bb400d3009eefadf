"""Idempotent streaming writes to tables, so a micro-batch replayed after a restart is applied exactly once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.session import get_small_file_settings, temporary_defaults
from ordermill.sources.datasets import Dataset
from ordermill.sources.snapshots import SnapshotTable
from ordermill.sources.storage import Storage

# For state with one entry per order: store it on disk, checkpoint only the changelog, and skip
# the extra lookup per entry that tracking the total row count requires.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as '5 minutes', the query processes all available data and stops. The
    checkpoint is tied to the query's output tables: reset them together or not at all.
    """

    checkpoint_path: str
    interval: str | None = None

    def change_id(self, batch_id: int) -> str:
        """Return an idempotency key for the batch, unique across streams writing to the same dataset."""
        stream_id = hashlib.sha256(
            self.checkpoint_path.rstrip("/").encode()
        ).hexdigest()[:12]
        return f"stream-{stream_id}-batch-{batch_id}"

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write: Callable[[DataFrame, int], object],
        is_written: Callable[[int], bool],
        output_mode: str = "append",
        tuning: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``write`` with each micro-batch and its id, unless ``is_written`` reports it as already written."""
        spark = stream_df.sparkSession
        # A new checkpoint restarts batch ids at 0, so new batches would be mistaken for replays.
        if is_written(0) and not Storage(spark, self.checkpoint_path).exists(
            f"{self.checkpoint_path}/offsets"
        ):
            raise ValueError(
                f"the stream has written before, but its checkpoint {self.checkpoint_path} is gone"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_written(batch_id):
                _materialize_batch(batch_df)
            else:
                write(batch_df, batch_id)

        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger_options)
        )
        # The query copies the session config at startup, but its file source keeps using this session's config.
        with temporary_defaults(spark, get_small_file_settings(spark)):
            with temporary_defaults(spark, tuning or {}):
                query = writer.option(
                    "checkpointLocation", self.checkpoint_path
                ).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def append_to(
        self,
        dataset: Dataset,
        stream_df: DataFrame,
        output_mode: str = "append",
        tuning: Mapping[str, str] | None = None,
    ) -> None:
        """Append each micro-batch to ``dataset``. Unlike Spark's file sink, this keeps it usable by batch jobs."""
        self.for_each_batch(
            stream_df,
            write=lambda batch_df, batch_id: dataset.append(
                batch_df, self.change_id(batch_id)
            ),
            is_written=lambda batch_id: dataset.has_applied(self.change_id(batch_id)),
            output_mode=output_mode,
            tuning=tuning,
        )

    def publish_to(
        self,
        table: SnapshotTable,
        stream_df: DataFrame,
        build_snapshot: Callable[[DataFrame, int], DataFrame],
        output_mode: str = "append",
        tuning: Mapping[str, str] | None = None,
    ) -> None:
        """After each micro-batch, publish ``build_snapshot(batch_df, batch_id)`` as a full snapshot of ``table``."""
        self.for_each_batch(
            stream_df,
            write=lambda batch_df, batch_id: table.publish(
                build_snapshot(batch_df, batch_id), batch_id
            ),
            is_written=table.has_version,
            output_mode=output_mode,
            tuning=tuning,
        )


def _materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch with a no-op write, since Spark only commits state when the batch is computed."""
    batch_df.write.format("noop").mode("append").save()
