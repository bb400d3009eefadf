"""Reference parsers for landing files, built on Python's csv and json modules, for checking Spark's results."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from decimal import Decimal

from ordermill.schema import ORDER_COLUMNS

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_quantity(text: str | None) -> int | None:
    if text is None or not re.fullmatch(_DECIMAL_PATTERN + " *", text):
        return None
    return _int32_or_none(int(Decimal(text)))


def parse_price(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        _DECIMAL_PATTERN + "([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def parse_csv_orders(text: str) -> list[tuple]:
    orders = []
    for record in parse_csv_records(text)[1:]:
        *leading_fields, quantity, price, category = [
            field or None for field in (record + [""] * 7)[:7]
        ]
        orders.append(
            (*leading_fields, parse_quantity(quantity), parse_price(price), category)
        )
    return orders


def parse_json_orders(text: str) -> tuple[list[tuple], list[str]]:
    """Parse JSON Lines text and return the orders and the malformed lines."""
    orders, malformed_lines = [], []
    for line in filter(str.strip, text.split("\n")):
        record = _parse_json_object(line)
        if record is None:
            malformed_lines.append(line)
        else:
            orders.append(
                tuple(
                    _parse_json_field(name, record.get(name)) for name in ORDER_COLUMNS
                )
            )
    return orders, malformed_lines


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_json_field(name: str, value: object) -> object:
    if name == "quantity":
        return _int32_or_none(value) if type(value) is int else None
    if name == "unit_price":
        return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, str) and (value or name != "order_date") else None


def _int32_or_none(number: int) -> int | None:
    return number if -(2**31) <= number < 2**31 else None
