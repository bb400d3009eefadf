"""Reports on the validation run history, which has one row per run with an array of rule ``outcomes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    forall,
    inline,
    size,
    struct,
    when,
)

from ordermill.functions.dates import to_utc_month
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.ordering import with_running_totals


def compute_failure_trend(runs: DataFrame) -> DataFrame:
    """Compute each rule's monthly failure rate across runs. A rule logged twice in a run counts once."""
    group_keys = ("run_month", "rule_kind", "column_name")
    outcomes = runs.select(
        "run_id", to_utc_month(col("run_at")).alias("run_month"), inline("outcomes")
    )
    per_run = (
        outcomes.filter(col("passed").isNotNull())
        .groupBy("run_id", *group_keys)
        .agg(bool_and("passed").alias("passed"), F.max("bad_rows").alias("bad_rows"))
    )
    failed_runs = count_if(~col("passed"))
    return per_run.groupBy(*group_keys).agg(
        count("*").alias("judged_runs"),
        failed_runs.alias("failed_runs"),
        (failed_runs / count("*")).alias("failure_rate"),
        sum_or_zero("bad_rows").alias("total_bad_rows"),
    )


def find_blocked_periods(runs: DataFrame) -> DataFrame:
    """Find each period of consecutive runs in which the quality gate blocked a feed, and its recovery time.

    Uses gaps-and-islands grouping: runs preceded by the same number of passing runs form one period,
    including the passing run that ends it.
    """
    passed, blocked = col("good"), ~col("good")
    all_passed = (size("outcomes") > 0) & forall(
        "outcomes", lambda outcome: outcome.passed
    )
    statuses = runs.select(
        "feed_name",
        "run_at",
        "run_id",
        "batch_rows",
        all_passed.eqNullSafe(True).alias("good"),
    )
    cumulative = with_running_totals(
        statuses, ["run_at", "run_id"], {"good_runs": passed.cast("int")}, ["feed_name"]
    )
    periods = cumulative.groupBy(
        "feed_name", (col("good_runs") - passed.cast("int")).alias("stretch")
    ).agg(
        F.min(struct("run_at", "run_id")).alias("first"),
        count_if(blocked).alias("blocked_runs"),
        sum_or_zero(when(blocked, col("batch_rows"))).alias("held_rows"),
        F.max(when(passed, col("run_at"))).alias("recovered_at"),
    )
    return periods.filter(col("blocked_runs") > 0).select(
        col("first.run_id").alias("first_run_id"),
        "feed_name",
        col("first.run_at").alias("blocked_from"),
        "blocked_runs",
        "held_rows",
        "recovered_at",
    )
