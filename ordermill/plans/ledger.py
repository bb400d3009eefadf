"""A ledger of the raw zone's files, which lets incremental loads avoid scanning the stored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from ordermill.operators.joins import flag_matches
from ordermill.operators.loads import FINGERPRINT_SCHEMA, compute_fingerprints
from ordermill.schema import STRING, struct_of
from ordermill.session import get_small_file_settings, temporary_defaults
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.zones import RawZone

LEDGER_FOLDER = "_ledger"
_SCHEMA = struct_of(
    FINGERPRINT_SCHEMA, data_file=STRING, _source_file=STRING, order_date=STRING
)


def update_ledger(zone: RawZone) -> DataFrame:
    """Record new data files in the ledger and return row fingerprints per source file, data file and order date.

    Data files are immutable, so each is read once, when it first appears in the listing. Entries for deleted
    files are ignored. The ledger is therefore correct regardless of which job wrote last or was interrupted.
    """
    zone.finish_pending()
    ledger = Dataset(zone.spark, f"{zone.path}/{LEDGER_FOLDER}/files", _SCHEMA)
    ledger.finish_pending()
    if not zone.exists():
        return ledger.read_or_empty()
    file_listing = zone.data_files().select("data_file", "written_at")
    with temporary_defaults(zone.spark, get_small_file_settings(zone.spark)):
        files, metrics = materialize_with_metrics(
            flag_matches(
                file_listing, ledger.read_or_empty(), ["data_file"], "is_known"
            ),
            oldest_unknown=F.min(when(~col("is_known"), unix_micros("written_at"))),
        )
    if metrics["oldest_unknown"] is not None:
        recent_rows = zone.read_written_since(
            timestamp_micros(lit(metrics["oldest_unknown"]))
        )
        new_files = files.filter(~col("is_known"))
        ledger.append(
            new_files.join(
                compute_fingerprints(recent_rows, "data_file", "order_date"),
                "data_file",
                "left",
            )
        )
    return (
        ledger.read_or_empty()
        .filter(col("row_count") > 0)
        .join(files, "data_file", "left_semi")
    )
