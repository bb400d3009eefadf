"""Unit tests for column expressions. The malformed values are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from ordermill.functions import csv_text, dates, numbers, text
from tests.support import parse_utc, table

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def apply_to_values(spark, column_func, values, data_type="string") -> dict:
    rows = (
        table(spark, f"value {data_type}", [[value] for value in values])
        .select(column_func(col("value")))
        .collect()
    )
    return {value: row[0] for value, row in zip(values, rows)}


def test_parse_quantity_truncates_toward_zero_and_nulls_invalid_values(spark):
    valid_cases = {
        "4.7": 4,
        "-4.7": -4,
        "+4": 4,
        " 004 ": 4,
        "5.": 5,
        "-.5": 0,
        "0." + "9" * 25: 0,
        "0" * 30 + "1": 1,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "9" * 30: None,
    }
    invalid_cases = dict.fromkeys(
        [None, "", " ", ".", "+", "1e2", "1,200", "2 pcs", "\t3", "3\n", "３", "1.2.3"]
    )
    expected = valid_cases | boundary_cases | invalid_cases
    assert apply_to_values(spark, numbers.parse_quantity, expected) == expected


def test_parse_price_accepts_only_finite_decimals(spark):
    valid_cases = {
        ".85": 0.85,
        " 8.95": 8.95,
        "1.25E2": 125.0,
        "-1e-2": -0.01,
        "1e-999": 0.0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "$5", "8,95", "e5"]
    )
    expected = valid_cases | invalid_cases
    assert apply_to_values(spark, numbers.parse_price, expected) == expected


def test_parse_day_accepts_only_valid_yyyy_mm_dd_dates(spark):
    valid_cases = {
        "2024-02-29": dt.date(2024, 2, 29),
        "0001-01-01": dt.date.min,
        "1582-10-10": dt.date(1582, 10, 10),
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2025-02-29",
            "2025-1-05",
            "2025-01-05 ",
            "2025-01-05\n",
            "20250105",
            "0000-01-01",
        ]
    )
    expected = (
        valid_cases
        | invalid_cases
        | dict.fromkeys(
            ["2025-01-5T", "2025-01-5 ", "+025-01-05", "2025-13-01", "2025-00-10"]
        )
    )
    assert apply_to_values(spark, dates.parse_day, expected) == expected


def test_utc_day_ignores_the_session_time_zone(spark, as_if_large):
    expected = {
        parse_utc("2025-01-31T23:59:59.999999"): dt.date(2025, 1, 31),
        parse_utc("1969-12-31T23:59:59.5"): dt.date(1969, 12, 31),
    }
    assert apply_to_values(spark, dates.utc_day, expected, "timestamp") == expected


def test_normalize_text_strips_only_spaces(spark):
    expected = {
        " Bücher ": "BÜCHER",
        "toys\t": "TOYS\t",
        "\xa0food": "\xa0FOOD",
        " ": "",
        None: None,
    }
    assert apply_to_values(spark, text.normalize_text, expected) == expected


def test_parent_folder(spark):
    expected = {
        "a/b/c.csv": "a/b",
        "c.csv": "",
        "/c.csv": "",
        "a/": "a",
        "a\nb/c": "a\nb",
        "": "",
    }
    assert apply_to_values(spark, text.parent_folder, expected) == expected


def test_value_shape(spark):
    expected = {
        "Ab-12 pcs": "Aa-99 a",
        "ORD007": "A999",
        "é３": "é３",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, text.value_shape, expected) == expected


def fields_of_all_records(file_text):
    return transform(csv_text.split_records(file_text), csv_text.split_fields)


def test_csv_text_round_trip(spark):
    rng, expected = random.Random(0), {}
    for _ in range(200):
        records = [
            [
                "".join(rng.choices('a ,"\r\n\\é', k=rng.randrange(5)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randrange(4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(records)
        expected[rng.choice(["", "\ufeff", "\ufeff\n"]) + buffer.getvalue()] = records
    assert apply_to_values(spark, fields_of_all_records, expected) == expected


def test_long_csv_fields_and_records_are_not_truncated(spark):
    expected = {
        '"'
        + 'a""\n' * 100_000
        + '"'
        + ",b" * 50_000: [['a"\n' * 100_000] + ["b"] * 50_000]
    }
    assert apply_to_values(spark, fields_of_all_records, expected) == expected
