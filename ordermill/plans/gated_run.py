"""End-to-end pipeline: ingest, quality gate, transform and publish."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordermill.functions.numbers import sum_or_zero
from ordermill.plans.ingest import ingest_csv, ingest_rows
from ordermill.plans.publish import publish_curated
from ordermill.plans.transform import TransformCounts, transform_raw
from ordermill.plans.validate import validate_raw
from ordermill.quality.evaluation import SuiteResult
from ordermill.quality.rules import Suite
from ordermill.quality.suites import FULL_SUITE
from ordermill.sources.catalog import table_name
from ordermill.sources.tables import create_literal_table
from ordermill.sources.zones import ValidatedZone, ZonePaths

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RunReport:
    """Result of a pipeline run. ``published`` maps tables to row counts and is empty if the quality gate failed."""

    verdict: SuiteResult
    published: dict[str, int] = field(default_factory=dict)


class StoredOrderCounts(NamedTuple):
    """Order row counts for the validated zone and the published table, plus published revenue."""

    validated_rows: int
    curated_rows: int
    curated_revenue: float


class GatedPipeline:
    """Four-stage pipeline over the zones under ``root``.

    Stages share state only through the zones, and each fully overwrites its output, so a failed stage can
    be retried independently. A failed quality gate is returned as a result, not raised, and is not retried.
    ``by_header`` and ``feed_folders`` control how the landing folder is read; see ``ingest_csv``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        suite: Suite = FULL_SUITE,
        retries: int = 1,
        retry_delay_seconds: float = 0,
        by_header: bool = False,
        feed_folders: bool = False,
    ):
        self.spark = spark
        self.zones = ZonePaths.under(root)
        self.database = database
        self.suite = suite
        self.retries = retries
        self.retry_delay_seconds = retry_delay_seconds
        self._reading = {"by_header": by_header, "feed_folders": feed_folders}

    def run(self, orders: DataFrame | None = None) -> RunReport:
        """Run the pipeline on ``orders`` (default: the landing folder), stopping if the quality gate fails."""
        self._attempt("ingest", lambda: self.ingest(orders))
        suite_result = self._attempt("validate", self.validate)
        if not suite_result.passed:
            log.error(
                "the gate stopped the run: %s",
                ", ".join(failure.name for failure in suite_result.failures),
            )
            return RunReport(suite_result)
        self._attempt("transform", self.transform)
        return RunReport(suite_result, self._attempt("publish", self.publish))

    def ingest(self, orders: DataFrame | None = None) -> int:
        """Stage 1: overwrite the raw zone."""
        if orders is None:
            return ingest_csv(
                self.spark, self.zones.landing, self.zones.raw, **self._reading
            )
        return ingest_rows(orders, self.zones.raw)

    def validate(self) -> SuiteResult:
        """Stage 2: validate the raw zone before cleaning can mask data quality issues."""
        return validate_raw(self.spark, self.zones.raw, self.suite)

    def transform(self) -> TransformCounts:
        """Stage 3: overwrite the validated zone."""
        return transform_raw(self.spark, self.zones.raw, self.zones.validated)

    def publish(self) -> dict[str, int]:
        """Stage 4: overwrite the curated zone and its catalog tables."""
        return publish_curated(
            self.spark, self.zones.validated, self.zones.curated, self.database
        )

    def read_published(self, table: str) -> DataFrame:
        """Read one of the three catalog tables, or return an empty DataFrame if it has not been published."""
        qualified_name = table_name(self.database, table)
        if self.spark.catalog.tableExists(qualified_name):
            return self.spark.table(qualified_name)
        return create_literal_table(
            self.spark,
            [],
            ValidatedZone(self.spark, self.zones.validated).datasets()[table].schema,
        )

    def stored_orders(self) -> StoredOrderCounts:
        """Return current validated and curated totals, which reflect the last run that passed the quality gate."""
        validated_rows = (
            ValidatedZone(self.spark, self.zones.validated)
            .orders.read_or_empty()
            .count()
        )
        curated_totals = (
            self.read_published("orders")
            .agg(count("*"), sum_or_zero("revenue"))
            .first()
        )
        return StoredOrderCounts(validated_rows, *curated_totals)

    def _attempt(self, stage_name: str, stage: Callable[[], T]) -> T:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception as error:
                log.warning(
                    "%s failed and will be tried again in %g s: %s",
                    stage_name,
                    self.retry_delay_seconds,
                    error,
                )
                time.sleep(self.retry_delay_seconds)
        return stage()
