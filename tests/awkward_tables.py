"""Small test tables with a high rate of edge cases. All values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from ordermill.schema import (
    BIGINT,
    BOOLEAN,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    RAW_SCHEMA,
    STRING,
    TEXT_ORDER_SCHEMA,
    TIMESTAMP,
    WALK_IN_CUSTOMER,
    struct_of,
)
from tests.support import INF, NAN, parse_utc, make_order

_FILE_SCHEMA = struct_of(
    file_id=BIGINT, feed_name=STRING, landed_at=TIMESTAMP, file_text=STRING
)
_RULE_RESULT_SCHEMA = struct_of(
    rule_kind=STRING, column_name=STRING, bad_rows=BIGINT, passed=BOOLEAN
)
_SCHEMAS = {
    "raw_orders": RAW_SCHEMA,
    "delta_orders": RAW_SCHEMA,
    "resent_orders": RAW_SCHEMA,
    "source_orders": ORDER_SCHEMA,
    "text_orders": TEXT_ORDER_SCHEMA,
    "landing_csv_files": _FILE_SCHEMA,
    "landing_json_files": _FILE_SCHEMA,
    "validation_runs": struct_of(
        run_id=BIGINT,
        feed_name=STRING,
        run_at=TIMESTAMP,
        batch_rows=BIGINT,
        outcomes=ArrayType(_RULE_RESULT_SCHEMA),
    ),
}

_VALID_DATES = [
    "2024-02-29",
    "2025-01-31",
    "2025-02-01",
    "2025-11-24",
    "2025-11-30",
    "2025-12-01",
    "2026-01-05",
]
_EDGE_CASE_VALUES = {
    "order_id": [None, "", " ", "ord1", "007"],
    "customer_id": [None, "", "cust1", WALK_IN_CUSTOMER, "\U0001f9f8", "Ａ"],
    "product_id": [None, "", " PROD1"],
    "order_date": [
        *(
            None,
            "",
            " ",
            "n/a",
            "2025-02-29",
            "2025-11-31",
            "2025-11-2",
            "2025-11-25 ",
            "2025-11-25\n",
            "2025-11-25T",
        ),
        *(
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "20251125",
            "13/01/2025",
            "01/13/2025",
            "31.04.2025",
        ),
        *(
            " 2025/11/25",
            "２025-11-25",
            "50%2F",
            "a=b",
            "..",
            "__HIVE_DEFAULT_PARTITION__",
            "very long " * 60,
        ),
    ],
    "quantity": [None, 0, -1, 10_000, 10_001, 2**31 - 1, -(2**31)],
    "unit_price": [
        None,
        0.0,
        -0.0,
        -1.0,
        NAN,
        INF,
        -INF,
        0.01,
        0.004,
        100_000.0,
        100_000.01,
    ],
    "category": [
        None,
        "",
        " ",
        " Food ",
        "food\t",
        "\xa0toys",
        "fod",
        "BOOTS",
        "toy\U0001f9f8",
        'a,"b"\r\nc',
        "é",
    ],
}
_EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        " 3 ",
        "\t3",
        "3\n",
        "2.7",
        "-2.7",
        "0.99999999999999999999",
        ".5",
        "5.",
        ".",
        "+",
        "+4",
        "004",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9" * 30,
        "1e2",
        "1E-2",
        "1e999",
        "1d",
        "0x1p3",
        "1,200",
        "$5",
    ),
    *("NaN", "Infinity", "inf", "NULL", "３"),
]
_HEADERS = [
    list(ORDER_COLUMNS),
    list(reversed(ORDER_COLUMNS)),
    [f" {name.upper()} " for name in ORDER_COLUMNS],
    [*ORDER_COLUMNS, "order_id", "note", "note", ""],
    list(ORDER_COLUMNS[:5]),
]


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(_SCHEMAS, ()))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    raw_orders = generate_edge_case_orders(rng, 900)
    tables = {
        "raw_orders": raw_orders,
        "delta_orders": generate_edge_case_orders(
            rng, 200, files=("new/a.csv", "new/b.csv", "b.csv")
        )
        + raw_orders[:20],
        "source_orders": _generate_orders_at_quality_thresholds(rng),
        "text_orders": _generate_string_typed_orders(rng, 600),
        "landing_csv_files": _files(
            [*_generate_csv_texts(rng), "", "\n\r\n", "\ufeff", "order_id", '""\n""\n'],
            rng,
        ),
        "landing_json_files": _files(
            [_generate_jsonl_text(rng) for _ in range(4)] + [""], rng
        ),
        "validation_runs": _generate_runs(rng),
        "resent_orders": _generate_resent_orders(rng, raw_orders),
    }
    return _write(output_dir, tables)


def _generate_resent_orders(rng: random.Random, raw_orders: list[dict]) -> list[dict]:
    """Generate rows for an unchanged file, a renamed copy of it, a modified file, and a new file."""
    unchanged_file, modified_file, *_ = sorted(
        {row["_source_file"] for row in raw_orders}
    )
    unchanged_rows = [
        row for row in raw_orders if row["_source_file"] == unchanged_file
    ]
    copied_rows = [row | {"_source_file": "copy.csv"} for row in unchanged_rows]
    return (
        unchanged_rows[::-1]
        + copied_rows
        + generate_edge_case_orders(rng, 40, files=(modified_file, "new/c.csv"))
    )


def generate_edge_case_orders(
    rng: random.Random, count: int, files=("b.csv", "/c.csv", "x/y/d.csv", "x/y/e.csv")
) -> list:
    """Generate orders with low-cardinality values to force collisions. A third are duplicates of a single row."""
    rows = []
    for _ in range(count - count // 3):
        row = make_order(
            f"ORD{rng.randrange(count)}",
            customer_id=f"CUST{rng.randrange(9)}",
            product_id=f"PROD{rng.randrange(6)}",
            order_date=rng.choice(_VALID_DATES),
            quantity=rng.randint(1, 2),
            unit_price=rng.choice([0.25, 4.0, 4.0, 4.0, 4.5, 16.0, 17.0]),
            category=rng.choice(["food", "toys", "books"]),
            _ingested_at=parse_utc("2025-11-20T23:59:59.999999")
            + dt.timedelta(
                days=rng.choice([0, 2, 4, 7, 14, 35, 42]), microseconds=rng.randrange(2)
            ),
            _source_file=rng.choice(files),
        )
        rows.append(
            row
            | {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_VALUES.items()
                if rng.random() < 0.12
            }
        )
    rows += [
        make_order(
            "ORD0", _ingested_at=parse_utc("2025-11-25T00:00"), _source_file=files[0]
        )
    ] * (count // 3)
    rng.shuffle(rows)
    return rows


def _generate_orders_at_quality_thresholds(rng: random.Random) -> list[dict]:
    """Generate orders with as many defects as both quality gates allow."""
    defects = [
        {},
        {"quantity": None},
        {"unit_price": None},
        {"category": None},
        {"category": " Toys "},
    ]
    return [
        make_order(
            f' O,"{i}"\\\r\n',
            order_date=rng.choice([*_VALID_DATES, "2025-02-30"]),
            **rng.choice(defects),
        )
        for i in range(60)
    ]


def _generate_string_typed_orders(rng: random.Random, count: int) -> list[dict]:
    def to_fuzzed_string(value: object) -> str | None:
        return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.3 else str(value)

    rows = generate_edge_case_orders(rng, count)
    return [
        row
        | {
            "quantity": to_fuzzed_string(row["quantity"]),
            "unit_price": to_fuzzed_string(row["unit_price"]),
        }
        for row in rows
    ]


def _generate_csv_texts(rng: random.Random) -> list[str]:
    texts = []
    for header in _HEADERS * 3:
        records = [header]
        for row in _generate_string_typed_orders(rng, rng.choice([0, 2, 25])):
            record = [row.get(name.strip().lower(), "x") for name in header]
            records.append(
                rng.choice(
                    [record] * 6 + [record[:3], [*record, ""], header, [], [" "]]
                )
            )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(records)
        body = buffer.getvalue()
        texts.append(
            rng.choice(["", "\ufeff", "\r\n\n"])
            + rng.choice([body, body.rstrip("\r\n")])
        )
    return texts


def _generate_jsonl_text(rng: random.Random) -> str:
    mistyped_values = [
        "2",
        "2.0",
        "2e0",
        "-0",
        "2147483648",
        "9" * 40,
        "1e999",
        '"2"',
        "true",
        "[2]",
        '{"quantity":2}',
    ]
    lines = []
    for row in generate_edge_case_orders(rng, 90):
        fields = rng.sample(ORDER_COLUMNS, rng.choice([6, 7]))
        line = json.dumps(
            {name: row[name] for name in fields}, ensure_ascii=rng.random() < 0.5
        )
        mistyped_line = f'{line[:-1]}, "{rng.choice([*ORDER_COLUMNS, "Quantity"])}": {rng.choice(mistyped_values)}}}'
        malformed_lines = [
            line[:30],
            f"{line} x",
            f"{line}{line}",
            f"{line},{line}",
            f"[{line}]",
            f"{line}]",
            "null",
            "7",
        ]
        edge_case_lines = [
            *malformed_lines,
            line.replace('"', "'"),
            "{}",
            "",
            " \t",
            f" {line}\r",
        ]
        lines.append(rng.choice([line, mistyped_line, rng.choice(edge_case_lines)]))
    return "\n".join(lines)


def _files(texts: list[str], rng: random.Random) -> list[dict]:
    timestamps = [
        "2025-03-31T23:59:59",
        "2025-04-01T00:00",
        "2025-12-31T23:59:59",
        "2026-01-01T00:00",
    ]
    return [
        {
            "file_id": file_id,
            "feed_name": "web",
            "landed_at": parse_utc(rng.choice(timestamps)),
            "file_text": text,
        }
        for file_id, text in enumerate(texts)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    def generate_outcome() -> dict:
        return {
            "rule_kind": rng.choice(["unique", "between", None]),
            "column_name": rng.choice(["quantity", None]),
            "bad_rows": rng.choice([0, 3, None]),
            "passed": rng.choice([True] * 6 + [False, None]),
        }

    return [
        {
            "run_id": run_id,
            "feed_name": rng.choice(["web", "web", "Web", ""]),
            "run_at": parse_utc("2025-01-31T22:00")
            + dt.timedelta(minutes=10 * rng.randrange(24)),
            "batch_rows": rng.choice([10, 0, None]),
            "outcomes": rng.choice(
                [
                    None,
                    [],
                    [None],
                    *([generate_outcome() for _ in range(n)] for n in (1, 1, 1, 2, 4)),
                ]
            ),
        }
        for run_id in range(150)
    ]


def _write(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(_SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
