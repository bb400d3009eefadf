"""Cleaning and enrichment of raw orders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    trim,
    try_divide,
    when,
)

from ordermill.functions.dates import (
    parse_month,
    parse_day,
    parse_known_format,
    extract_year,
)
from ordermill.functions.numbers import (
    finite_or_null,
    is_positive_finite,
    parse_price,
    parse_quantity,
)
from ordermill.functions.rows import explode_records, with_columns_once
from ordermill.functions.text import normalize_text
from ordermill.schema import (
    ID_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    STRING,
    WALK_IN_CUSTOMER,
)

_TEXT_PARSERS: dict[str, Callable[[Column], Column]] = {
    "quantity": parse_quantity,
    "unit_price": parse_price,
}


def cast_orders(orders: DataFrame) -> DataFrame:
    """Cast the order columns to their declared types. Unparseable values become null.

    Columns that already have the right type are left unchanged to preserve predicate pushdown.
    """
    cols_to_cast = [
        name
        for name in ORDER_COLUMNS
        if orders.schema[name].dataType != ORDER_SCHEMA[name].dataType
    ]
    return (
        with_columns_once(
            orders,
            {name: _cast_to_declared_type(orders, name) for name in cols_to_cast},
        )
        if cols_to_cast
        else orders
    )


def _cast_to_declared_type(orders: DataFrame, name: str) -> Column:
    if name in _TEXT_PARSERS and orders.schema[name].dataType == STRING:
        return _TEXT_PARSERS[name](col(name))
    return col(name).try_cast(ORDER_SCHEMA[name].dataType)


def has_keys() -> Column:
    """Check that all three ID columns are non-null. Empty strings count as valid IDs."""
    return reduce(and_, (col(name).isNotNull() for name in ID_COLUMNS))


def has_positive_amounts() -> Column:
    """Check that quantity and price are positive. NaN and infinite prices fail, as they would corrupt sums."""
    return (col("quantity") > 0) & is_positive_finite(col("unit_price"))


def is_clean() -> Column:
    """Check whether a typed row passes the cleaning rules. The result is never null."""
    return coalesce(has_keys() & has_positive_amounts(), lit(False))


def revenue() -> Column:
    """Return quantity times unit price, unrounded."""
    return col("quantity") * col("unit_price")


def drop_null_keys(orders: DataFrame) -> DataFrame:
    """Drop rows with a null order, customer or product ID."""
    return orders.filter(has_keys())


def keep_positive_amounts(orders: DataFrame) -> DataFrame:
    """Keep typed rows with a positive quantity and a positive, finite unit price."""
    return orders.filter(has_positive_amounts())


def filter_valid_rows(orders: DataFrame) -> DataFrame:
    """Return the rows that pass the cleaning rules, cast to the order schema but otherwise unchanged."""
    return keep_positive_amounts(cast_orders(drop_null_keys(orders)))


def normalize_category(orders: DataFrame) -> DataFrame:
    """Normalize case and whitespace in ``category`` so that variants aggregate together."""
    return orders.withColumn("category", normalize_text(col("category")))


def clean_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid rows with the seven typed order columns plus ``keep``. Duplicates and invalid dates are retained."""
    return normalize_category(filter_valid_rows(orders)).select(*ORDER_COLUMNS, *keep)


def add_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue``, the quantity times the unit price."""
    return orders.withColumn("revenue", revenue())


def add_calendar(orders: DataFrame) -> DataFrame:
    """Add ``order_month`` and ``order_year``; both are null unless ``order_date`` is a valid yyyy-MM-dd date."""
    with_month = orders.withColumn(
        "order_month", parse_month(col("order_date").cast("string"))
    )
    return with_month.withColumn("order_year", extract_year(col("order_month")))


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Add revenue, month and year columns to cleaned orders for downstream aggregation."""
    return add_calendar(add_revenue(orders))


def prepare_orders(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and enrich orders for use in reports and models."""
    return enrich_orders(clean_orders(orders, keep))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a valid date, adding the parsed date as ``order_day``."""
    return orders.withColumn("order_day", parse_day(col("order_date"))).filter(
        col("order_day").isNotNull()
    )


def filter_known_customer_orders(orders: DataFrame) -> DataFrame:
    """Keep orders from known customers, excluding the shared walk-in account."""
    return orders.filter(col("customer_id") != WALK_IN_CUSTOMER)


def count_rows_by_drop_reason(orders: DataFrame) -> DataFrame:
    """Count rows by the first cleaning rule they fail, or as 'kept'. Outcomes with a zero count are included."""
    quantity = col("typed_quantity")
    price = col("typed_price")
    rules = {
        "null_key": ~has_keys(),
        "quantity_missing": col("quantity").isNull(),
        "quantity_unreadable": quantity.isNull(),
        "quantity_not_positive": quantity <= 0,
        "price_missing": col("unit_price").isNull(),
        "price_unreadable": price.isNull(),
        "price_not_positive": price <= 0,
        "kept": lit(True),
    }
    typed_orders = orders.withColumns(
        {
            "typed_quantity": _cast_to_declared_type(orders, "quantity"),
            "typed_price": finite_or_null(_cast_to_declared_type(orders, "unit_price")),
        }
    )
    first_matching_step = coalesce(
        *(
            when(condition, step_no)
            for step_no, condition in enumerate(rules.values(), 1)
        )
    )
    counts = typed_orders.select(first_matching_step.alias("step")).agg(
        count("*").alias("all_rows"),
        *(
            count_if(col("step") == step_no).alias(outcome)
            for step_no, outcome in enumerate(rules, 1)
        ),
    )
    return counts.select(
        explode_records(
            {
                "outcome": outcome,
                "step_no": step_no,
                "row_count": col(outcome),
                "row_share": try_divide(outcome, "all_rows"),
            }
            for step_no, outcome in enumerate(rules, 1)
        )
    )


def repair_dates(orders: DataFrame) -> DataFrame:
    """Add ``repaired_date``, the order date as yyyy-MM-dd, and ``date_form``, its detected source format.

    Dates are never imputed: invalid dates are marked 'unreadable', and null or blank ones 'missing'.
    """
    date_text = trim("order_date")
    parsed = col("_reading")
    repaired = orders.withColumn("_reading", parse_known_format(date_text)).withColumn(
        "repaired_date", when(parse_day(parsed.iso_text).isNotNull(), parsed.iso_text)
    )
    source_format = (
        when(col("repaired_date").isNotNull(), parsed.form)
        .when(date_text != "", "unreadable")
        .otherwise("missing")
    )
    return repaired.withColumn("date_form", source_format).drop("_reading")
