"""Tests for datasets, zones, snapshots, the catalog and shared storage, including crash recovery."""

from __future__ import annotations

import datetime as dt
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ordermill.schema import INT, STRING, struct_of
from ordermill.session import overriding, temporary_defaults, run_concurrently
from ordermill.sources.catalog import (
    register_external_table,
    scratch_database,
    table_name,
)
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import create_scratch_folder
from ordermill.sources.snapshots import SnapshotTable
from ordermill.sources.storage import Storage, require_disjoint_paths
from ordermill.sources.tables import create_literal_table
from ordermill.sources.zones import RawZone
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    data_files,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    stop_at,
)

SCHEMA = struct_of(part=STRING, value=INT)


@pytest.fixture
def dataset(spark, tmp_path):
    seeded_dataset = Dataset(spark, str(tmp_path / "data set"), SCHEMA, ["part"])
    assert (
        seeded_dataset.replace(
            create_literal_table(spark, [("007", 1), ("b", 2), (None, 3)], SCHEMA)
        )
        == 3
    )
    return seeded_dataset


def test_replace_removes_old_partitions_regardless_of_session_config(
    spark, as_if_large, dataset
):
    dataset.replace(create_literal_table(spark, [("007", 9)], SCHEMA))
    assert collect_sorted_rows(dataset.read()) == [("007", 9)]


def test_replace_rejects_directory_with_unexpected_contents(spark, dataset, tmp_path):
    with pytest.raises(ValueError, match="not a dataset"):
        Dataset(spark, str(tmp_path), SCHEMA).replace(
            create_literal_table(spark, [], SCHEMA)
        )
    with pytest.raises(ValueError, match="not a dataset"):
        Dataset(spark, dataset.path, SCHEMA, ["value"]).replace(
            create_literal_table(spark, [], SCHEMA)
        )
    assert dataset.read().count() == 3


def test_replace_partitions_preserves_other_partitions(spark, dataset):
    dataset.replace_partitions(create_literal_table(spark, [(None, 9)], SCHEMA))
    assert_same_rows(dataset.read(), [("007", 1), ("b", 2), (None, 9)])


@pytest.mark.parametrize(
    ("operation", "call"), [("touch", 1), ("move", 1), ("move", 2), ("move", 4)]
)
def test_interrupted_append_is_idempotent_on_retry(spark, dataset, operation, call):
    new_rows = [("007", 4), ("c", 5), (None, 6)]
    with stop_at(Storage, operation, call):
        dataset.append(create_literal_table(spark, new_rows, SCHEMA), "feed=web/1")
    for _ in range(2):
        dataset.append(create_literal_table(spark, new_rows, SCHEMA), "feed=web/1")
    assert_same_rows(dataset.read(), [("007", 1), ("b", 2), (None, 3), *new_rows])


def test_raw_zone_round_trips_arbitrary_date_strings(spark, tmp_path):
    dates = [
        "2025-01-05",
        "20250105",
        "01/05/2025",
        "a%2Fb",
        " ",
        "x" * 400,
        "昨日",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    raw_df = create_orders_df(
        spark, [make_order(order_date=date) for date in (*dates, None)]
    )
    zone = RawZone(spark, str(tmp_path))
    zone.replace(raw_df)
    assert_same_rows(zone.read(), raw_df)
    assert_same_rows(zone.read_as_found(), raw_df)


def test_read_days_prunes_partitions_outside_date_range(spark, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    zone.replace(
        create_orders_df(
            spark,
            [
                make_order(order_date=date)
                for date in ("2025-01-05", "2025-01-05x", "2025-01-09")
            ],
        )
    )
    for name in data_files(tmp_path):
        if not name.startswith("order_date=2025-01-05/"):
            # Corrupt the file so that any attempt to read it fails.
            (tmp_path / name).write_bytes(b"not Parquet")
    assert collect_sorted_rows(
        zone.read_days(dt.date(2025, 1, 1), dt.date(2025, 1, 8)), "order_date"
    ) == [("2025-01-05",)]


def test_readers_see_previous_snapshot_until_next_is_committed(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert snapshots.read().isEmpty()
    snapshots.publish(create_literal_table(spark, [("a", 0)], SCHEMA), 0)
    with stop_at(Storage, "touch"):
        snapshots.publish(create_literal_table(spark, [("a", 99)], SCHEMA), 1)
    assert not snapshots.has_version(1)
    for version in range(1, 5):
        snapshots.publish(
            snapshots.read().withColumn("value", col("value") + 1), version
        )
    assert collect_sorted_rows(snapshots.read()) == [("a", 4)]
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="not newer"):
        snapshots.publish(snapshots.read(), 4)


def test_partitioned_external_table_is_readable_and_retains_files_after_drop(
    spark, dataset
):
    with scratch_database(spark) as database:
        register_external_table(dataset, database, "select")
        assert_same_rows(
            spark.table(table_name(database, "select")).select(*SCHEMA.names),
            dataset.read(),
        )
    assert not spark.catalog.databaseExists(database)
    assert dataset.read().count() == 3


@pytest.mark.parametrize("other", ["raw", "raw/", "raw/inner", "elsewhere/../raw", "."])
def test_rejects_overlapping_paths(spark, tmp_path, other):
    require_disjoint_paths(spark, f"{tmp_path}/raw", f"{tmp_path}/raw2")
    with pytest.raises(ValueError, match="overlap"):
        require_disjoint_paths(spark, f"file://{tmp_path}/raw", f"{tmp_path}/{other}")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "trial").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/trial-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_spark, "trial")


def test_temporary_defaults_respect_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with overriding(spark, {explicit_key: 7}), temporary_defaults(
        spark, {explicit_key: 8, unset_key: 9}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("7", "9")
    assert spark.conf.get(unset_key, None) is None


def test_overlapping_temporary_defaults_persist_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(temporary_defaults(spark, {key: 9}))
    first.close()
    assert spark.conf.get(key) == "9"
    second.close()
    assert spark.conf.get(key, None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    def fail():
        raise SimulatedCrash

    results = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(3).count())])
    assert results == [3]
