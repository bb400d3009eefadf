"""Run the quality gate and store its results, or quarantine invalid rows instead of stopping the pipeline."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, size, struct, when
from pyspark.sql.types import ArrayType

from ordermill.functions.rows import alias_columns
from ordermill.quality.evaluation import (
    RuleResult,
    SuiteResult,
    evaluate_suite,
    rules_of_type,
)
from ordermill.quality.reports import RULE_REPORT_SCHEMA, build_rule_report
from ordermill.quality.rules import ColumnExists, Suite
from ordermill.quality.screening import with_violation_reasons
from ordermill.quality.suites import FULL_SUITE
from ordermill.schema import RAW_SCHEMA, STRING, TIMESTAMP, struct_of
from ordermill.session import (
    SMALL_PARTITION_SETTINGS,
    get_small_file_settings,
    temporary_defaults,
    run_concurrently,
)
from ordermill.sources.datasets import Dataset
from ordermill.sources.storage import require_disjoint_paths
from ordermill.sources.zones import RawZone

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

RESULT_SCHEMA = struct_of(
    RULE_REPORT_SCHEMA,
    asset_name=STRING,
    run_at=TIMESTAMP,
    run_name=STRING,
    run_id=STRING,
)
SCREENED_SCHEMA = struct_of(RAW_SCHEMA, reasons=ArrayType(STRING), outcome=STRING)


@dataclass(frozen=True)
class ScreeningCounts:
    """Accepted and quarantined row counts, which sum to the input row count."""

    accepted: int
    quarantined: int


def validate_raw(
    spark: SparkSession, raw_path: str, suite: Suite = FULL_SUITE
) -> SuiteResult:
    """Validate the raw zone as a whole. An empty zone or a missing column fails rules instead of raising.

    A column counts as missing if any file lacks it. Those files are logged.
    """
    required_columns = {
        rule.column for rule in rules_of_type(suite, ColumnExists).values()
    }
    raw, missing_columns = RawZone(spark, raw_path).examine(required_columns)
    with temporary_defaults(
        spark, SMALL_PARTITION_SETTINGS | get_small_file_settings(spark)
    ):
        suite_result, bad_file_counts = run_concurrently(
            spark,
            [
                lambda: evaluate_suite(raw, suite),
                lambda: _count_files_missing_columns(missing_columns),
            ],
        )
    suite_result = replace(
        suite_result,
        results=tuple(
            _with_bad_files(r, bad_file_counts) for r in suite_result.results
        ),
    )
    log.info(
        "%s, %d rows: %d rules evaluated, %d passed, %d failed",
        raw_path,
        suite_result.row_count,
        *suite_result.tally,
    )
    for failure in suite_result.failures:
        row_detail = "" if failure.bad_rows is None else f" on {failure.bad_rows} rows"
        log.warning(
            "%s: %s%s, %s", failure.name, failure.outcome, row_detail, failure.rule
        )
    return suite_result


def _count_files_missing_columns(missing_columns: DataFrame | None) -> Counter[str]:
    counts: Counter[str] = Counter()
    for file, column in (
        () if missing_columns is None else missing_columns.toLocalIterator()
    ):
        log.warning("%s lacks the column %s", file, column)
        counts[column] += 1
    return counts


def _with_bad_files(result: RuleResult, bad_file_counts: Counter[str]) -> RuleResult:
    if not (isinstance(result.rule, ColumnExists) and result.passed):
        return result
    bad_files = bad_file_counts[result.rule.column]
    return replace(
        result, outcome="failed" if bad_files else "passed", bad_files=bad_files
    )


class ResultStore:
    """Stores the results of passed and failed validation runs, partitioned by run id."""

    def __init__(self, spark: SparkSession, path: str):
        self._results = Dataset(spark, path, RESULT_SCHEMA, ["run_id"])

    def save(self, run_id: str, asset_name: str, suite_result: SuiteResult) -> None:
        """Save a run's results. Reusing a run id overwrites only that run's partition."""
        if not run_id:
            raise ValueError("a run needs an id")
        now = dt.datetime.now(dt.timezone.utc)
        run_name = f"{now:%Y%m%d-%H%M%S}-{asset_name}"
        metadata = alias_columns(
            {
                "asset_name": asset_name,
                "run_at": now,
                "run_name": run_name,
                "run_id": run_id,
            }
        )
        self._results.replace_partitions(
            build_rule_report(self._results.spark, suite_result).select("*", *metadata)
        )

    def read(self) -> DataFrame:
        """Return one row per run and rule."""
        return self._results.read_or_empty()

    def read_runs(self) -> DataFrame:
        """Return one row per run in the format ``quality.history`` expects, using the asset name as the feed name."""
        outcome = struct("rule_kind", "column_name", "bad_rows", "passed")
        results = self.read().withColumnsRenamed(
            {"asset_name": "feed_name", "total_rows": "batch_rows"}
        )
        runs = results.groupBy("run_id", "feed_name", "run_at", "batch_rows")
        return runs.agg(collect_list(outcome).alias("outcomes"))


def quarantine_rows(
    spark: SparkSession, raw_path: str, screened_path: str, suite: Suite = FULL_SUITE
) -> ScreeningCounts:
    """Partition raw rows into ``outcome=accepted`` and ``outcome=quarantined``, with reasons, in a single write."""
    require_disjoint_paths(spark, raw_path, screened_path)
    is_valid = size("reasons") == 0
    screened = with_violation_reasons(RawZone(spark, raw_path).read(), suite)
    counts = screened_rows_dataset(spark, screened_path).replace_and_count(
        screened.withColumn("outcome", when(is_valid, ACCEPTED).otherwise(QUARANTINED)),
        accepted=is_valid,
        quarantined=~is_valid,
    )
    log.info("accepted %(accepted)d rows and quarantined %(quarantined)d", counts)
    return ScreeningCounts(**counts)


def screened_rows_dataset(spark: SparkSession, path: str) -> Dataset:
    """Return the dataset of accepted and quarantined rows written by ``quarantine_rows``."""
    return Dataset(spark, path, SCREENED_SCHEMA, ["outcome"], cluster_by=())
