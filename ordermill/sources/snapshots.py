"""A versioned summary table that a stream republishes after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import Storage
from ordermill.sources.tables import create_literal_table

_NUM_SLOTS = 3
_VERSION_MARKER = "_VERSION_"


class SnapshotTable:
    """Versioned snapshots of a table, written round-robin to three directories.

    A version is committed only once its marker file exists. Readers therefore never see a partial write,
    a new version can be computed from the current one, and storage does not grow with the version count.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._storage = Storage(spark, path)
        self._slots = [
            Dataset(spark, f"{path}/slot-{slot}", schema) for slot in range(_NUM_SLOTS)
        ]

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        latest = self._latest()
        return (
            create_literal_table(self.spark, [], self.schema)
            if latest is None
            else self._slots[latest[1]].read()
        )

    def version(self) -> int | None:
        """Return the latest committed version number, if any."""
        latest = self._latest()
        return None if latest is None else latest[0]

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one has been published."""
        latest = self._latest()
        return latest is not None and latest[0] >= version

    def publish(self, df: DataFrame, version: int) -> None:
        """Publish ``df`` as the next version. It may be derived from the current version."""
        latest = self._latest()
        if latest is not None and latest[0] >= version:
            raise ValueError(
                f"version {version} is not newer than the published version {latest[0]}"
            )
        slot = self._slots[0 if latest is None else (latest[1] + 1) % _NUM_SLOTS]
        slot.replace(df)
        self._storage.touch(f"{slot.path}/{_VERSION_MARKER}{version}")

    def _latest(self) -> tuple[int, int] | None:
        """Return the highest published version and its slot index."""
        published_versions = (
            (int(name.removeprefix(_VERSION_MARKER)), index)
            for index, slot in enumerate(self._slots)
            for name in self._storage.names_in(slot.path)
            if name.startswith(_VERSION_MARKER)
        )
        return max(published_versions, default=None)
