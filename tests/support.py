"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.cleaning import prepare_orders
from ordermill.operators.joins import BROADCAST_LIMIT_SETTING
from ordermill.schema import ORDER_COLUMNS, RAW_SCHEMA
from ordermill.sources.tables import create_literal_table

NAN = math.nan
INF = math.inf

# Forces small tables through the large-data code paths, with deliberately unfavorable session settings.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def parse_utc(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def make_order(order_id: str | None = "ORD1", **overrides: object) -> dict[str, object]:
    """Build a valid synthetic raw order and apply the given column overrides."""
    return {
        "order_id": order_id,
        "customer_id": "CUST1",
        "product_id": "PROD1",
        "order_date": "2025-03-14",
        "quantity": 2,
        "unit_price": 5.0,
        "category": "food",
        "_ingested_at": parse_utc("2025-03-15T06:00"),
        "_source_file": "landing/web/a.csv",
    } | overrides


def create_orders_df(
    spark: SparkSession, orders: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return create_literal_table(
        spark, [[row[name] for name in schema.names] for row in orders], schema
    )


def create_sales_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build prepared orders with quantity 1 from rows of order ID, customer, date, price and optional category."""
    columns = ("order_id", "customer_id", "order_date", "unit_price", "category")
    return prepare_orders(
        create_orders_df(
            spark, [make_order(quantity=1, **dict(zip(columns, row))) for row in rows]
        )
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_table(spark, rows, StructType.fromDDL(schema))


def nullify_empty_dates(raw_df: DataFrame) -> DataFrame:
    """Replace empty dates with null.

    This is the only change a storage round trip makes: empty dates go to the null partition and read back as null.
    """
    return raw_df.replace("", None, subset=["order_date"])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    normalized_rows = [
        tuple(
            v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
            for v in row
        )
        for row in rows
    ]
    return sorted(normalized_rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares exact values before floats, so rounding differences cannot reorder rows."""
    null_flags = [value is None for value in row]
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return null_flags, exact_values, float_keys


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, comparing floats to nine digits and treating NaNs as equal."""
    actual_rows, expected_rows = (
        collect_sorted_rows(data) if isinstance(data, DataFrame) else in_order(data)
        for data in (actual, expected)
    )
    for found, wanted in zip(actual_rows, expected_rows):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def run_sql(tables_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement with each table in ``tables_dir`` as a view, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(tables_dir: str, statement: str) -> list[tuple]:
    return run_sql(tables_dir, statement)[1]


def assert_matches_sql(result_df: DataFrame, tables_dir: str, statement: str) -> None:
    columns, rows = run_sql(tables_dir, statement)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_same_rows(result_df, rows)


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each non-hidden Parquet file under ``folder`` to its modification time."""
    paths = {path.relative_to(folder): path for path in Path(folder).rglob("*.parquet")}
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in paths.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def count_rows_in_new_files(folder: Path, previous_files: dict[str, int]) -> int:
    """Count the rows in files added under ``folder`` since the ``data_files`` snapshot ``previous_files``."""
    return sum(
        pq.read_metadata(folder / name).num_rows
        for name in data_files(folder).keys() - previous_files.keys()
    )


@contextmanager
def unreadable_rows(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the existing Parquet files under ``folder`` so row reads fail but footers stay readable."""
    original_contents = {
        folder / name: (folder / name).read_bytes() for name in data_files(folder)
    }
    original_times = {
        path: (path.stat().st_atime_ns, path.stat().st_mtime_ns)
        for path in original_contents
    }

    def write_preserving_times(path: Path, content: bytes) -> None:
        path.write_bytes(content)
        os.utime(path, ns=original_times[path])

    for path, content in original_contents.items():
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        write_preserving_times(
            path, content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
        )
    yield
    for path, content in original_contents.items():
        write_preserving_times(path, content)


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of the tasks run in the block.

    The metrics are read from an event log written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def write_files(folder: Path, contents_by_name: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def build_csv_text(*records: str) -> str:
    return "\n".join([",".join(ORDER_COLUMNS), *records]) + "\n"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before (or ``after``) call number ``call`` of a method and assert that the block fails."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
