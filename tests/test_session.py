"""Tests for per-step Spark session configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermill.session import overriding, clone_session


def test_clone_inherits_config_without_modifying_existing_session(spark):
    existing_spark = SparkSession.builder.config(
        "spark.task.maxFailures", "4"
    ).getOrCreate()
    with overriding(existing_spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        cloned_spark = clone_session(
            existing_spark, {"spark.sql.maxConcurrentOutputFileWriters": 5}
        )
    assert cloned_spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert cloned_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "5"
    assert existing_spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
