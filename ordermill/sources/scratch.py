"""Checkpoints and scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.functions.rows import alias_columns
from ordermill.session import CLEAN_CHECKPOINTS_SETTING, is_classic
from ordermill.sources.storage import Storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory accessible to all executors. It is deleted when the application exits."""
    return _create_temp_folder(spark, _get_checkpoint_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` once and return a DataFrame backed by a reliable checkpoint.

    The checkpoint is deleted once unreferenced. On Spark Connect, server settings control its location and cleanup.
    """
    if not is_classic(rows.sparkSession):
        return rows.checkpoint()
    _get_checkpoint_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    _register_checkpoint_cleanup(checkpoint_df)
    return _reset_inflated_size_estimate(checkpoint_df)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute global aggregates, in the same pass except on Spark Connect."""
    if not is_classic(rows.sparkSession):
        checkpoint_df = materialize(rows)
        return (
            checkpoint_df,
            checkpoint_df.agg(*alias_columns(aggregates)).first().asDict(),
        )
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def _register_checkpoint_cleanup(checkpoint_df: DataFrame) -> None:
    """If session-wide checkpoint cleanup is disabled, register this checkpoint for deletion once unreferenced."""
    sc = checkpoint_df.sparkSession.sparkContext
    if (
        checkpoint_df.sparkSession.conf.get(CLEAN_CHECKPOINTS_SETTING, "false")
        != "true"
    ):
        cleaner = sc._jsc.sc().cleaner()
        rdd = checkpoint_df._jdf.logicalPlan().rdd()
        if cleaner.isDefined():
            cleaner.get().registerRDDCheckpointDataForCleanup(rdd, rdd.id())


def _reset_inflated_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset the size estimate that a checkpoint inherits from its plan if it no longer fits in a long.

    A join multiplies the estimates of its inputs, so in a loop the number of digits would grow
    exponentially, until planning takes longer than execution.
    """
    spark = checkpoint_df.sparkSession
    plan = checkpoint_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpoint_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_folder(
            spark, f"file://{tempfile.gettempdir()}", "ordermill"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_temp_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    storage = Storage(spark, parent_dir)
    temp_dir = storage.new_folder(storage.qualified(parent_dir), prefix)
    temp_dir.remove_on_exit()
    return temp_dir.path
