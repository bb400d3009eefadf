"""Run Ordermill's jobs. The exit status is 0 on success, 1 if the data fails a check and 2 on any error."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from ordermill.operators.cleaning import cast_orders
from ordermill.plans import compaction, explore, ingest, publish, transform, validate
from ordermill.plans.gated_run import GatedPipeline
from ordermill.plans.inventory import build_raw_inventory
from ordermill.plans.reload import reload_files
from ordermill.plans.upsert import CurrentOrders
from ordermill.quality.evaluation import SuiteResult
from ordermill.quality.rules import Suite
from ordermill.quality.stored_rules import read_suite_file
from ordermill.quality.suites import SUITES
from ordermill.schema import RAW_COLUMNS
from ordermill.session import build_session
from ordermill.sources.landing import read_inferred_csv
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.storage import require_disjoint_paths
from ordermill.sources.zones import RawZone
from ordermill.streaming.customer_totals import CustomerTotals
from ordermill.streaming.first_sightings import DistinctOrders, LiveCategorySummary
from ordermill.streaming.landing import FileQualityGate, ingest_stream, stream_landing
from ordermill.streaming.monitors import FeedSessionMonitor, WindowedQualityMonitor
from ordermill.streaming.runner import StreamConfig

log = logging.getLogger(__name__)

SUCCESS, CHECK_FAILED, ERROR = 0, 1, 2

_RAW_ORDER_STREAMS = {
    "category-summary": LiveCategorySummary,
    "customer-totals": CustomerTotals,
    "distinct-orders": DistinctOrders,
    "slot-quality": WindowedQualityMonitor,
    "feed-activity": FeedSessionMonitor,
}


class DataQualityError(Exception):
    """Raised when a job completes but the data fails a quality check."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a SparkSession if none is provided."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    settings = dict(args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        if spark is not None:
            job(spark, **args)
        else:
            with build_session(settings=settings) as session:
                job(session, **args)
    except DataQualityError as exc:
        log.error("%s", exc)
        return CHECK_FAILED
    except Exception:
        log.exception("the job did not finish")
        return ERROR
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., object], *positionals: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].partition(". ")[0].rstrip(".")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    ingest_parser = add_command("ingest", ingest.ingest_csv, "landing_path", "raw_path")
    ingest_parser.add_argument(
        "--split-files",
        action="store_true",
        help="for large files without line breaks inside fields",
    )
    add_command(
        "ingest-json", ingest.ingest_json, "landing_path", "raw_path", "quarantine_path"
    )
    add_command(
        "ingest-by-header", ingest.ingest_by_header, "landing_path", "records_path"
    )
    add_command("ingest-table", _ingest_table, "table_path", "raw_path")
    validate_parser = add_command("validate", _validate, "raw_path")
    quarantine_parser = add_command(
        "quarantine", _quarantine, "raw_path", "screened_path"
    )
    add_command("transform", transform.transform_raw, "raw_path", "validated_path")
    add_command("summarize", transform.rebuild_summaries, "validated_path")
    add_command(
        "publish", publish.publish_curated, "validated_path", "curated_path", "database"
    )
    add_command("reopen", publish.reopen_curated, "curated_path", "database")
    sql_parser = add_command("sql", _run_sql, "curated_path", "database", "statement")
    run_parser = add_command("run", _run_pipeline, "root", "database")
    run_parser.add_argument(
        "--retries", type=int, default=1, help="further tries for a stage that fails"
    )
    run_parser.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    for command_parser in (ingest_parser, run_parser):
        command_parser.add_argument(
            "--by-header",
            action="store_true",
            help="find columns by each file's own header",
        )
        command_parser.add_argument(
            "--feed-folders",
            action="store_true",
            help="load subfolders too, keeping full paths",
        )
    for quality_parser in (validate_parser, quarantine_parser, run_parser):
        quality_parser.add_argument(
            "--suite",
            default="full",
            help="'full', 'basic' or the path of a JSON suite",
        )
    for quality_parser in (validate_parser, run_parser):
        quality_parser.add_argument(
            "--store",
            nargs=2,
            metavar=("RESULTS_PATH", "RUN_ID"),
            help="keep the gate's results",
        )

    add_command("append", _append, "delivery_path", "raw_path")
    add_command("compact", compaction.compact_raw, "raw_path")
    inventory_parser = add_command("inventory", _inventory, "raw_path")
    add_command(
        "reload", _reload, "delivery_path", "raw_path", "validated_path", "delivery_id"
    )
    add_command("refresh", _refresh, "delivery_path", "validated_path", "delivery_id")
    add_command("upsert", _upsert, "delivery_path", "table_path", "delivery_id")
    add_command("purge", _purge, "table_path")
    reconcile_parser = add_command(
        "reconcile", _reconcile, "raw_path", "validated_path"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=["ingest", "gate", *_RAW_ORDER_STREAMS])
    for positional in ("source_path", "target_path", "checkpoint_path"):
        stream_parser.add_argument(positional)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '5 minutes'",
    )
    stream_parser.add_argument("--max-files", type=int, help="files per batch")

    explore_parser = add_command("explore", _explore, "path")
    explore_parser.add_argument(
        "--csv", action="store_true", help="read CSV and infer its types"
    )
    for report_parser in (
        sql_parser,
        inventory_parser,
        reconcile_parser,
        explore_parser,
    ):
        report_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the report's tables as Parquet instead",
        )
    query_parser = add_command("query", _run_query, "name", "tables_dir")
    query_parser.add_argument(
        "--output", metavar="NEW_FOLDER", help="write the whole result as Parquet"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _load_suite(spark: SparkSession, name_or_path: str) -> Suite:
    return SUITES.get(name_or_path) or read_suite_file(spark, name_or_path)


def _read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery without enforcing a schema, so a missing column raises instead of being filled with nulls."""
    return cast_orders(RawZone(spark, path).read_as_found().select(*RAW_COLUMNS))


def _write_report(sections: Mapping[str, DataFrame], output: str | None = None) -> None:
    if output:
        explore.save(sections, output)
    else:
        for line in explore.render_sections(sections):
            print(line)


def _ingest_table(spark: SparkSession, table_path: str, raw_path: str) -> None:
    """Overwrite the raw zone with orders from a Parquet table."""
    require_disjoint_paths(spark, table_path, raw_path)
    ingest.ingest_rows(spark.read.parquet(table_path), raw_path, source=table_path)


def _validate(
    spark: SparkSession, raw_path: str, suite: str, store: Sequence[str] | None
) -> None:
    """Validate the raw zone against a suite of data quality rules."""
    _finalize_validation(
        spark, validate.validate_raw(spark, raw_path, _load_suite(spark, suite)), store
    )


def _finalize_validation(
    spark: SparkSession, suite_result: SuiteResult, store: Sequence[str] | None
) -> None:
    if store:
        results_path, run_id = store
        validate.ResultStore(spark, results_path).save(
            run_id, "raw_orders", suite_result
        )
    if not suite_result.passed:
        raise DataQualityError("the raw orders did not pass the gate")


def _quarantine(
    spark: SparkSession, raw_path: str, screened_path: str, suite: str
) -> None:
    """Split the raw zone into accepted and quarantined rows."""
    validate.quarantine_rows(spark, raw_path, screened_path, _load_suite(spark, suite))


def _run_pipeline(
    spark: SparkSession,
    root: str,
    database: str,
    suite: str,
    retries: int,
    retry_delay: float,
    store: Sequence[str] | None,
    **reading: bool,
) -> None:
    """Ingest, validate, transform and publish the zones under a root directory."""
    pipeline = GatedPipeline(
        spark,
        root,
        database,
        _load_suite(spark, suite),
        retries,
        retry_delay,
        **reading,
    )
    _finalize_validation(spark, pipeline.run().verdict, store)


def _run_sql(
    spark: SparkSession,
    curated_path: str,
    database: str,
    statement: str,
    output: str | None,
) -> None:
    """Re-register the published tables and execute a SQL statement."""
    publish.reopen_curated(spark, curated_path, database)
    _write_report({"Answer": spark.sql(statement)}, output)


def _append(spark: SparkSession, delivery_path: str, raw_path: str) -> None:
    """Append a delivery's new source files to the raw zone."""
    ingest.append_new_files(_read_delivery(spark, delivery_path), raw_path)


def _inventory(spark: SparkSession, raw_path: str, output: str | None) -> None:
    """Summarize each date partition in the raw zone."""
    _write_report(
        {
            "Dates": build_raw_inventory(spark, raw_path).orderBy(
                desc("data_files"), desc("order_date")
            )
        },
        output,
    )


def _reload(
    spark: SparkSession,
    delivery_path: str,
    raw_path: str,
    validated_path: str,
    delivery_id: str,
) -> None:
    """Load a delivery whose files may replace or duplicate previously ingested files."""
    reload_files(
        _read_delivery(spark, delivery_path), raw_path, validated_path, delivery_id
    )


def _refresh(
    spark: SparkSession, delivery_path: str, validated_path: str, delivery_id: str
) -> None:
    """Add a delivery to the validated zone, rebuilding only the affected months."""
    transform.refresh_months(
        _read_delivery(spark, delivery_path), validated_path, delivery_id
    )


def _upsert(
    spark: SparkSession, delivery_path: str, table_path: str, delivery_id: str
) -> None:
    """Upsert a delivery into the current orders table."""
    CurrentOrders(spark, table_path).merge(
        _read_delivery(spark, delivery_path), delivery_id
    )


def _purge(spark: SparkSession, table_path: str) -> None:
    """Delete superseded versions from the current orders table."""
    CurrentOrders(spark, table_path).purge()


def _reconcile(
    spark: SparkSession, raw_path: str, validated_path: str, output: str | None
) -> None:
    """Reconcile the validated zone against the raw zone by month."""
    monthly_df, metrics = materialize_with_metrics(
        transform.reconcile(spark, raw_path, validated_path),
        unbalanced=count_if(~col("balanced")),
    )
    _write_report({"Months": monthly_df.orderBy("balanced", "order_month")}, output)
    if metrics["unbalanced"]:
        raise DataQualityError(f"{metrics['unbalanced']} months do not balance")


def _run_stream(
    spark: SparkSession,
    name: str,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    every: str | None,
    max_files: int | None,
) -> None:
    """Run a checkpointed stream from a landing directory ('ingest', 'gate') or a raw zone (all others)."""
    config = StreamConfig(checkpoint_path, every)
    if name == "ingest":
        ingest_stream(
            stream_landing(spark, source_path, max_files), target_path, config
        )
    elif name == "gate":
        FileQualityGate(spark, target_path).follow(
            stream_landing(spark, source_path, max_files), config
        )
    else:
        _RAW_ORDER_STREAMS[name](spark, target_path).follow(
            RawZone(spark, source_path).read_stream(max_files), config
        )


def _explore(spark: SparkSession, path: str, csv: bool, output: str | None) -> None:
    """Generate a profiling report for an orders table."""
    orders_df = (
        read_inferred_csv(spark, path) if csv else RawZone(spark, path).read_as_found()
    )
    _write_report(explore.explore(orders_df), output)


def _run_query(
    spark: SparkSession, name: str, tables_dir: str, output: str | None
) -> None:
    """Run a predefined query, such as sales.categories_by_revenue, against a directory of tables."""
    module_name, _, query_name = name.partition(".")
    result_df = getattr(
        importlib.import_module(f"ordermill.queries.{module_name}"), query_name
    )(spark, tables_dir)
    if output:
        result_df.write.parquet(output)
    else:
        _write_report({name: result_df})
