"""The two validation suites for raw orders. Neither is a subset of the other, so the caller chooses which to run."""

from __future__ import annotations

from ordermill.functions.dates import ISO_DATE_PATTERN
from ordermill.quality.rules import (
    AllPresent,
    Between,
    ColumnExists,
    InSet,
    Matches,
    NotNull,
    Positive,
    RowCount,
    Suite,
    Unique,
)
from ordermill.schema import ID_COLUMNS, KNOWN_CATEGORIES, ORDER_COLUMNS

# Fifteen rules covering the schema, primary key, amount ranges, date format and known categories.
FULL_SUITE: Suite = {
    "empty_batch": RowCount(min_value=1),
    **{f"missing_{name}": ColumnExists(name) for name in ORDER_COLUMNS},
    "null_order_id": NotNull("order_id"),
    "null_customer_id": NotNull("customer_id"),
    "repeated_order_id": Unique("order_id"),
    "quantity_range": Between("quantity", 1, 10_000),
    "price_range": Between("unit_price", 0.01, 100_000),
    "date_shape": Matches("order_date", ISO_DATE_PATTERN),
    "unknown_category": InSet("category", KNOWN_CATEGORIES, normalize=True),
}

# Four checks that run in a single scan without shuffling rows.
BASIC_SUITE: Suite = {
    "not_empty": RowCount(min_value=1),
    "required_keys": AllPresent((*ID_COLUMNS, "order_date")),
    "positive_quantity": Positive("quantity"),
    "positive_unit_price": Positive("unit_price"),
}

SUITES = {"full": FULL_SUITE, "basic": BASIC_SUITE}
