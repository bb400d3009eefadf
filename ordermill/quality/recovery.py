"""Repair and recover quarantined orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from ordermill.operators.categories import correct_category_typos
from ordermill.operators.cleaning import repair_dates
from ordermill.operators.versions import version
from ordermill.quality.rules import Suite
from ordermill.quality.screening import violates_any_row_rule
from ordermill.quality.suites import FULL_SUITE
from ordermill.schema import RAW_COLUMNS


def recover_orders(quarantined: DataFrame, suite: Suite = FULL_SUITE) -> DataFrame:
    """Return the quarantined orders that pass the suite after repairs that need no manual review.

    Duplicate order ids are deduplicated to the latest version, provided all their rows share one customer
    and product; otherwise the id is a placeholder for different purchases and is excluded. Dates in known
    formats are normalized, and categories within one edit of a known category are corrected.
    """
    purchase_key = struct("customer_id", "product_id")
    orders = quarantined.groupBy("order_id").agg(
        F.max(version()).alias("latest"),
        (F.min(purchase_key) == F.max(purchase_key)).alias("is_one_purchase"),
    )
    deduplicated = orders.filter("is_one_purchase").select("order_id", "latest.*")
    repaired = repair_dates(deduplicated).withColumn(
        "order_date", coalesce("repaired_date", "order_date")
    )
    return (
        correct_category_typos(repaired)
        .filter(~violates_any_row_rule(suite))
        .select(*RAW_COLUMNS)
    )
