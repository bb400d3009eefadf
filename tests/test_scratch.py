"""Tests for checkpointing in iterative jobs and externally created Spark sessions."""

from __future__ import annotations

import gc
import time
from pathlib import Path
from urllib.parse import urlparse

from ordermill.session import CLEAN_CHECKPOINTS_SETTING, overriding
from ordermill.sources.scratch import materialize


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(10)
    for _ in range(8):
        df = materialize(df.join(df.toDF("id"), "id"))
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 2**63 and df.count() == 10


def test_materialize_cleans_up_checkpoint_when_session_cleanup_is_disabled(spark):
    context_conf = spark.sparkContext._jsc.sc().conf()
    context_conf.set(CLEAN_CHECKPOINTS_SETTING, "false")
    no_cleanup_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CLEAN_CHECKPOINTS_SETTING: "false",
    }
    try:
        with overriding(spark, no_cleanup_conf):
            library_checkpoint, user_checkpoint = (
                Path(
                    urlparse(df._jdf.logicalPlan().rdd().getCheckpointFile().get()).path
                )
                for df in (materialize(spark.range(3)), spark.range(3).checkpoint())
            )
    finally:
        context_conf.set(CLEAN_CHECKPOINTS_SETTING, "true")
    deadline = time.monotonic() + 60
    while library_checkpoint.exists() and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(1)
    assert user_checkpoint.exists() and not library_checkpoint.exists()
