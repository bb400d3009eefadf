"""Tests for ingesting landing files and rows. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from ordermill.operators.json_lines import parse_lines
from ordermill.operators.loads import compare_files
from ordermill.plans import ingest
from ordermill.schema import ORDER_COLUMNS, ORDER_SCHEMA, RAW_SCHEMA
from ordermill.session import overriding
from ordermill.sources.landing import read_inferred_csv, read_order_csv
from ordermill.sources.storage import Storage
from ordermill.sources.zones import RawZone
from tests import plain_python
from tests.support import (
    assert_same_rows,
    parse_utc,
    build_csv_text,
    data_files,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    stop_at,
    table,
    write_files,
)


def read_landing_files(tables_dir: str, extension: str) -> dict[str, str]:
    files = pq.read_table(f"{tables_dir}/landing_{extension}_files.parquet").to_pylist()
    return {f"{file['file_id']}.{extension}": file["file_text"] for file in files}


def test_ingest_csv_matches_python_parser(spark, tables_dir, tmp_path):
    landing_files = read_landing_files(tables_dir, "csv")
    expected = [
        (*row, name)
        for name, text in landing_files.items()
        for row in plain_python.parse_csv_orders(text)
    ]
    assert ingest.ingest_csv(
        spark, write_files(tmp_path / "landing", landing_files), f"{tmp_path}/raw"
    ) == len(expected)
    raw_df = RawZone(spark, f"{tmp_path}/raw").read()
    assert raw_df.schema == RAW_SCHEMA
    assert_same_rows(raw_df.drop("_ingested_at"), expected)
    assert raw_df.select("_ingested_at").dropna().distinct().count() == min(
        len(expected), 1
    )


def test_ingest_json_matches_python_parser(spark, tables_dir, tmp_path):
    landing_files = read_landing_files(tables_dir, "json")
    parsed_files = {
        name: plain_python.parse_json_orders(text)
        for name, text in landing_files.items()
    }
    orders = [(*row, name) for name, (rows, _) in parsed_files.items() for row in rows]
    corrupt_lines = [
        (name, line) for name, (_, lines) in parsed_files.items() for line in lines
    ]
    counts = ingest.ingest_json(
        spark,
        write_files(tmp_path / "landing", landing_files),
        f"{tmp_path}/raw",
        f"{tmp_path}/bad",
    )
    assert_same_rows(
        ingest.corrupt_lines_dataset(spark, f"{tmp_path}/bad").read(), corrupt_lines
    )
    assert_same_rows(
        RawZone(spark, f"{tmp_path}/raw").read().drop("_ingested_at"), orders
    )
    assert counts == ingest.LoadCounts(len(orders), len(corrupt_lines))


def test_ingest_csv_handles_mixed_line_endings_and_preserves_quoted_newlines(
    spark, tmp_path
):
    text = '\r\nheader\r\nA,C,P,d,1,2,"x\r\ny"\r\n\r\nB,C,P,d,1,2,z\nD,C,\r\n#E\r\n'
    ingest.ingest_csv(
        spark,
        write_files(tmp_path / "landing", {"day 1+2%.csv": text}),
        f"{tmp_path}/raw",
    )
    raw_df = RawZone(spark, f"{tmp_path}/raw").read()
    expected = [
        ("A", "P", "x\r\ny"),
        ("B", "P", "z"),
        ("D", None, None),
        ("#E", None, None),
    ]
    assert_same_rows(raw_df.select("order_id", "product_id", "category"), expected)
    assert raw_df.first()["_source_file"] == "day 1+2%.csv"


@pytest.mark.parametrize("by_header", [False, True])
def test_ingest_csv_matches_python_parser_on_random_quotes_and_line_endings(
    spark, tmp_path, by_header
):
    rng = random.Random(1)

    def make_random_field() -> str:
        value = "".join(
            rng.choices(
                ["1", "é", " ", ",", '"', "\r", "\n", "\r\n", "\\"], k=rng.randrange(4)
            )
        )
        return (
            '"' + value.replace('"', '""') + '"'
            if rng.random() < 0.3 or set(value) & set(',"\r\n')
            else value
        )

    line_endings = ["\n", "\r\n", "\r\n\r\n", "\n\n"]
    records = (
        ",".join(make_random_field() for _ in range(rng.randint(2, 9)))
        + rng.choice(line_endings)
        for _ in range(50_000)
    )
    text = build_csv_text() + "".join(records) + 'A\r\nA,C,P,d,1,2,"toys\r"'
    ingest.ingest_csv(
        spark,
        write_files(tmp_path / "landing", {"a.csv": text}),
        f"{tmp_path}/raw",
        by_header=by_header,
    )
    assert_same_rows(
        RawZone(spark, f"{tmp_path}/raw").read().select(*ORDER_COLUMNS),
        plain_python.parse_csv_orders(text),
    )


@pytest.mark.parametrize("mode", ["positional", "split_files", "by_header"])
def test_ingest_csv_accepts_any_number_of_extra_fields(spark, tmp_path, mode):
    records = (
        f"{num_extra_fields},C,P,d,1,2,toys" + ",x" * num_extra_fields
        for num_extra_fields in (21_000, 300_000)
    )
    landing_dir = write_files(tmp_path / "landing", {"a.csv": build_csv_text(*records)})
    ingest.ingest_csv(
        spark,
        landing_dir,
        f"{tmp_path}/raw",
        mode == "split_files",
        mode == "by_header",
    )
    loaded = collect_sorted_rows(
        RawZone(spark, f"{tmp_path}/raw").read(), "order_id", "category"
    )
    assert loaded == [("21000", "toys"), ("300000", "toys")]


def test_json_line_cannot_close_its_wrapper_array(spark):
    corrupt_lines = [
        '{"order_id":"A"},null] {}',
        '{"order_id":"A"},{"order_id":"B"}]',
        '{"order_id":"A"},{}',
        "null",
        '{"a":[1',
    ]
    parsed_df = parse_lines(
        table(
            spark,
            "line string",
            [[line] for line in ['{"order_id":"A"} ', "{}", " ", *corrupt_lines]],
        )
    )
    assert_same_rows(
        parsed_df.select("order_id", "broken_line"),
        [("A", None), (None, None), *((None, line) for line in corrupt_lines)],
    )


def test_schema_inference_preserves_quoted_newlines_in_crlf_file(spark, tmp_path):
    text = 'note,seen at,n\r\n"x\r\ny",2025-01-05T06:00:00Z,1\r\n"z\r",,2\r\n'
    inferred_df = read_inferred_csv(spark, write_files(tmp_path, {"a.csv": text}))
    assert inferred_df.dtypes == [
        ("note", "string"),
        ("seen at", "timestamp"),
        ("n", "int"),
    ]
    assert collect_sorted_rows(inferred_df) == [
        ("x\r\ny", parse_utc("2025-01-05T06:00"), 1),
        ("z\r", None, 2),
    ]


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    records = [
        f'ORD{i},C,P,2025-01-05,1,2,"a,""b"""' if i % 2 else f"ORD{i},C"
        for i in range(500)
    ]
    landing_dir = write_files(
        tmp_path, {"large.csv": build_csv_text("", *records).replace("\n", "\r\n")}
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        split_df = read_order_csv(spark, landing_dir, split_files=True)
        assert split_df.rdd.getNumPartitions() > 4
        assert_same_rows(split_df, read_order_csv(spark, landing_dir))


def test_full_reload_removes_stale_partitions(spark, tmp_path):
    for name, date in (("then", "2025-01-01"), ("now", "2025-01-02")):
        landing_dir = write_files(
            tmp_path / name, {f"{name}.csv": build_csv_text(f"A,C,P,{date},1,2,toys")}
        )
        ingest.ingest_csv(spark, landing_dir, f"{tmp_path}/raw")
    assert [
        partition_dir.name for partition_dir in (tmp_path / "raw").glob("order_date=*")
    ] == ["order_date=2025-01-02"]


def test_missing_landing_folder_leaves_raw_zone_unchanged(spark, tmp_path):
    ingest.ingest_rows(
        create_orders_df(spark, [make_order()], ORDER_SCHEMA), f"{tmp_path}/raw"
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.ingest_csv(spark, f"{tmp_path}/mistyped", f"{tmp_path}/raw")
    assert collect_sorted_rows(
        RawZone(spark, f"{tmp_path}/raw").read(), "order_id", "_source_file"
    ) == [("ORD1", "inline_sample")]


def test_ingest_by_header_maps_columns_and_quarantines_ragged_records(spark, tmp_path):
    text = '\ufeff Quantity ,note,ORDER_ID,order_id\r\n2,"a,\nb",A,ignored\r\n3,"short"\r\n'
    counts = ingest.ingest_by_header(
        spark, write_files(tmp_path / "landing", {"a.csv": text}), f"{tmp_path}/records"
    )
    assert counts == ingest.LoadCounts(loaded=1, quarantined=1)
    records_df = ingest.matched_records_dataset(spark, f"{tmp_path}/records").read()
    assert_same_rows(
        records_df.select(
            "outcome",
            "order_id",
            "quantity",
            "category",
            "field_count",
            "record_text",
            "_source_file",
        ),
        [
            ("loaded", "A", "2", None, 4, None, "a.csv"),
            ("quarantined", None, None, None, 2, '3,"short"', "a.csv"),
        ],
    )


def test_schema_inference_handles_multiline_fields(spark, tmp_path):
    inferred_df = read_inferred_csv(
        spark,
        write_files(
            tmp_path, {"a.csv": build_csv_text('A,C,P,2025-01-05,1,2.5,"a\nb"')}
        ),
    )
    assert tuple(inferred_df.columns) == ORDER_COLUMNS
    assert [data_type for _, data_type in inferred_df.dtypes[3:]] == [
        "date",
        "int",
        "double",
        "string",
    ]
    assert inferred_df.first().category == "a\nb"


def test_compare_files_classifies_files_by_content(spark):
    def create_files_df(**order_ids_by_file):
        rows = [
            make_order(order_id, _source_file=name)
            for name, ids in order_ids_by_file.items()
            for order_id in ids
        ]
        return create_orders_df(spark, rows)

    statuses_df = compare_files(
        create_files_df(a="BA", b="CCEE", c="AB", d="AAB"),
        create_files_df(a="AB", b="CCDD"),
    )
    assert collect_sorted_rows(statuses_df) == [
        ("a", 2, "resent"),
        ("b", 4, "rewritten"),
        ("c", 2, "renamed"),
        ("d", 3, "new"),
    ]


def test_append_is_idempotent_after_interruption_between_partitions(spark, tmp_path):
    existing_orders = [
        make_order("A", order_date="2025-01-01"),
        make_order("B", order_date="2025-01-02"),
    ]
    late_orders = [
        make_order("C", order_date=date, _source_file="late.csv")
        for date in ("2025-01-02", "2025-01-02", "2025-01-03")
    ]
    raw_zone = RawZone(spark, str(tmp_path))
    raw_zone.replace(create_orders_df(spark, existing_orders))
    files_before = data_files(tmp_path)
    incoming_df = create_orders_df(spark, [*late_orders, make_order("known file")])
    with stop_at(Storage, "move", call=2):
        ingest.append_new_files(incoming_df, raw_zone.path)
    for _ in range(2):
        ingest.append_new_files(incoming_df, raw_zone.path)
    assert_same_rows(
        raw_zone.read(), create_orders_df(spark, existing_orders + late_orders)
    )
    assert files_before.items() < data_files(tmp_path).items()
