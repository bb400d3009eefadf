"""Tests for data quality rules, stored suites, the quality gate and its result store."""

from __future__ import annotations

import json
import re

import pytest

from ordermill.plans.validate import (
    ResultStore,
    ScreeningCounts,
    quarantine_rows,
    screened_rows_dataset,
    validate_raw,
)
from ordermill.quality.evaluation import evaluate_suite
from ordermill.quality.history import find_blocked_periods
from ordermill.quality.recovery import recover_orders
from ordermill.quality.screening import with_violation_reasons
from ordermill.quality.stored_rules import (
    RULE_TABLE_SCHEMA,
    apply_stored_rules,
    read_suite_file,
    summarize_suite_outcomes,
)
from ordermill.quality.suggestions import suggest_rules
from ordermill.quality.suites import BASIC_SUITE, FULL_SUITE
from ordermill.queries import validation
from ordermill.queries.inputs import raw_orders
from ordermill.queries.sql_fragments import evaluate_full_suite
from ordermill.schema import RAW_COLUMNS
from ordermill.sources.tables import create_literal_table
from ordermill.sources.zones import RawZone
from tests.support import (
    NAN,
    assert_same_rows,
    make_order,
    create_orders_df,
    collect_sorted_rows,
    fetch_sql_rows,
    table,
    write_files,
)


def failed(verdict) -> dict:
    return {failure.name: failure.bad_rows for failure in verdict.failures}


@pytest.mark.parametrize(
    ("flaw", "by_full_suite", "by_basic_suite"),
    [
        (
            {
                "quantity": 10_000,
                "unit_price": 0.01,
                "category": " Toys ",
                "order_date": "2025-02-30",
            },
            {},
            {},
        ),
        (
            {"quantity": None, "unit_price": None, "category": None, "customer_id": ""},
            {},
            {},
        ),
        ({"order_id": "A"}, {"repeated_order_id": 2}, {}),
        (
            {"order_id": None, "customer_id": None},
            {"null_order_id": 1, "null_customer_id": 1},
            {"required_keys": 1},
        ),
        ({"product_id": None, "order_date": None}, {}, {"required_keys": 1}),
        ({"quantity": 0}, {"quantity_range": 1}, {"positive_quantity": 1}),
        ({"unit_price": -1.0}, {"price_range": 1}, {"positive_unit_price": 1}),
        (
            {"quantity": 10_001, "unit_price": NAN},
            {"quantity_range": 1, "price_range": 1},
            {},
        ),
        (
            {"order_date": "2025-03-14\n", "category": "toys\t"},
            {"date_shape": 1, "unknown_category": 1},
            {},
        ),
    ],
)
def test_suites_report_expected_violations(spark, flaw, by_full_suite, by_basic_suite):
    orders_df = create_orders_df(spark, [make_order("A"), make_order(**flaw)])
    assert failed(evaluate_suite(orders_df, FULL_SUITE)) == by_full_suite
    assert failed(evaluate_suite(orders_df, BASIC_SUITE)) == by_basic_suite


def test_empty_zone_fails_only_empty_batch_rule(spark, tmp_path, caplog):
    RawZone(spark, str(tmp_path)).replace(create_orders_df(spark, []))
    with caplog.at_level("INFO", "ordermill"):
        assert failed(validate_raw(spark, str(tmp_path))) == {"empty_batch": None}
    assert "15 rules evaluated, 14 passed, 1 failed" in caplog.text


def test_missing_column_fails_only_dependent_rules(spark, tmp_path):
    create_orders_df(spark, [make_order()]).drop("quantity").write.partitionBy(
        "order_date"
    ).parquet(f"{tmp_path}/raw")
    assert failed(validate_raw(spark, f"{tmp_path}/raw")) == {
        "missing_quantity": None,
        "quantity_range": None,
    }
    assert failed(validate_raw(spark, f"{tmp_path}/raw", BASIC_SUITE)) == {
        "positive_quantity": None
    }


def test_stored_rules_report_passed_failed_and_invalid_outcomes(spark):
    asset_df = table(
        spark,
        "`a.b` string, n double",
        [("x", 1.0), ("x", NAN), ("x.", NAN), (None, 5.0), (None, None)],
    )
    cases = [
        (("row_count", None, 5.0, 5.0, None, None), (None, "passed")),
        (("row_count", None, None, 4.5, None, None), (None, "failed")),
        (("column_exists", "N", None, None, None, None), (None, "failed")),
        (("column_exists", None, None, None, None, None), (None, "failed")),
        (("not_null", "a.b", None, None, None, None), (2, "failed")),
        (("not_null", None, None, None, None, None), (None, "invalid")),
        (("unique", "a.b", None, None, None, None), (2, "failed")),
        (("unique", "n", None, None, None, None), (2, "failed")),
        (("between", "n", None, None, None, None), (2, "failed")),
        (("between", "n", 2.0, None, None, None), (3, "failed")),
        (("between", "a.b", 1.0, 2.0, None, None), (None, "invalid")),
        (("regex", "a.b", None, None, "x|x.", None), (0, "passed")),
        (("regex", "a.b", None, None, r"\p{Lower}", None), (1, "failed")),
        (("regex", "a.b", None, None, r"\Qx.", None), (2, "failed")),
        (("regex", "a.b", None, None, "(?x) x # one letter", None), (1, "failed")),
        (("regex", "a.b", None, None, "x)(", None), (None, "invalid")),
        (("regex", "a.b", None, None, None, None), (None, "invalid")),
        (("regex", "n", None, None, ".*", None), (None, "invalid")),
        (("in_set", "a.b", None, None, None, ["x", None, "x"]), (1, "failed")),
        (("in_set", "a.b", None, None, None, []), (3, "failed")),
        (("in_set", "a.b", None, None, None, None), (None, "invalid")),
        (("positive", "n", None, None, None, None), (None, "invalid")),
    ]
    rows = [
        (rule_id, "s", name, *rule)
        for rule_id, (rule, _) in enumerate(cases)
        for name in ("asset", "retired")
    ]
    rules_df = create_literal_table(spark, rows, RULE_TABLE_SCHEMA)
    outcomes_df = apply_stored_rules(
        rules_df, {"asset": asset_df, "without rules": asset_df}
    )
    assert_same_rows(
        outcomes_df.select("rule_id", "bad_rows", "outcome"),
        [(n, *r) for n, (_, r) in enumerate(cases)],
    )
    assert collect_sorted_rows(summarize_suite_outcomes(outcomes_df)) == [
        ("asset", "s", 22, 2, 20, 19, False)
    ]


def test_sample_rule_violation_counts_match_sql(spark, sample_dir):
    report = {
        row.rule_id: row
        for row in validation.stored_suites_report(spark, sample_dir).collect()
    }
    rules = fetch_sql_rows(
        sample_dir, "FROM quality_rules WHERE asset_name = 'raw_orders'"
    )
    assert report.keys() == {rule[0] for rule in rules}
    for rule in rules:
        if report[rule[0]].bad_rows is not None:
            assert report[rule[0]].bad_rows == count_violations_with_sql(
                sample_dir, *rule[2:]
            )


def test_sample_suite_counts_for_other_tables_match_sql(spark, sample_dir):
    expected = {}
    for rule in fetch_sql_rows(
        sample_dir,
        "FROM quality_rules WHERE asset_name IN ('orders', 'lineitem', 'customer')",
    ):
        expected.setdefault((rule[2], rule[1]), []).append(
            count_violations_with_sql(sample_dir, *rule[2:])
        )
    results_df = validation.stored_suites_other_tables(spark, sample_dir)
    assert_same_rows(
        results_df.select("asset_name", "suite_name", "evaluated_rules", "violations"),
        [(*suite, len(counts), sum(counts)) for suite, counts in expected.items()],
    )


def count_violations_with_sql(
    tables_dir, asset, kind, column, low, high, regex, values
) -> int:
    low, high = ("NULL" if bound is None else bound for bound in (low, high))
    violation_expr = {
        "not_null": f"{column} IS NULL",
        "unique": f"count({column}) OVER (PARTITION BY {column}) > 1",
        "between": f"isnan({column}::DOUBLE) OR {column} < {low} OR {column} > {high}",
        "regex": f"NOT regexp_full_match({column}, '{regex}')",
        "in_set": f"NOT list_contains({[value for value in values or () if value]}::VARCHAR[], {column})",
    }.get(kind, "false")
    return fetch_sql_rows(
        tables_dir,
        f"SELECT count(*) FROM (SELECT {violation_expr} AS bad FROM {asset}) WHERE bad",
    )[0][0]


def test_suggested_rules_pass_on_source_table(spark, tables_dir):
    orders_df = raw_orders(spark, tables_dir)
    outcomes_df = apply_stored_rules(
        suggest_rules(orders_df, "orders"), {"orders": orders_df}
    )
    assert set(collect_sorted_rows(outcomes_df, "outcome")) == {("passed",)}


def test_rules_suggested_from_clean_export_detect_invalid_orders(spark, sample_dir):
    rules_df = validation.suggest_quality_rules(spark, sample_dir)
    outcomes_df = apply_stored_rules(
        rules_df, {"raw_orders": raw_orders(spark, sample_dir)}
    )
    failures = set(
        collect_sorted_rows(
            outcomes_df.filter("outcome = 'failed'"), "rule_kind", "column_name"
        )
    )
    assert {
        ("unique", "order_id"),
        ("between", "quantity"),
        ("regex", "order_date"),
        ("in_set", "category"),
    } < failures


def test_recovers_only_safely_repairable_orders(spark):
    repairable = [
        make_order("A", order_date="14.03.2025"),
        make_order("B", category="fod"),
        make_order("C"),
        make_order("C", quantity=3),
    ]
    unrepairable = [
        make_order("D", category="pets"),
        make_order("E", quantity=0),
        make_order("F"),
        make_order("F", customer_id="other"),
    ]
    recovered_df = recover_orders(create_orders_df(spark, repairable + unrepairable))
    assert_same_rows(
        recovered_df,
        create_orders_df(
            spark,
            [
                make_order("A"),
                make_order("B", category="FOOD"),
                make_order("C", quantity=3),
            ],
        ),
    )


def test_evaluates_suite_loaded_from_json(spark, tmp_path):
    expectations = [
        ("expect_table_row_count_to_be_between", {"min_value": 1, "max_value": None}),
        (
            "expect_column_values_to_match_regex",
            {"column": "order_date", "regex": r"-\d\d$"},
        ),
        (
            "expect_column_values_to_be_in_set",
            {"column": "category", "value_set": ["FOOD"], "normalize": True},
        ),
        (
            "expect_column_values_to_be_in_set",
            {"column": "category", "value_set": ["FOOD"]},
        ),
        ("expect_column_values_to_be_unique", {"column": "order_id", "mostly": 0.9}),
        ("expect_the_unexpected", {}),
    ]
    document = {
        "expectations": [
            {"expectation_type": kind, "kwargs": kwargs}
            for kind, kwargs in expectations
        ]
    }
    suite = read_suite_file(
        spark,
        write_files(tmp_path, {"suite.json": json.dumps(document)}) + "/suite.json",
    )
    outcomes = [
        result.outcome
        for result in evaluate_suite(
            create_orders_df(spark, [make_order()]), suite
        ).results
    ]
    assert outcomes == ["passed", "passed", "passed", "failed", "invalid", "invalid"]


def test_saving_existing_run_overwrites_only_that_run(spark, tmp_path):
    store = ResultStore(spark, f"{tmp_path}/results")
    passing, failing = (
        evaluate_suite(create_orders_df(spark, rows), BASIC_SUITE)
        for rows in ([make_order()], [])
    )
    for run_id, verdict in (("007", failing), ("a/b", failing), ("a/b", passing)):
        store.save(run_id, "orders", verdict)
    assert collect_sorted_rows(
        store.read().groupBy("run_id", "gate_passed").count()
    ) == [("007", False, 4), ("a/b", True, 4)]
    (period,) = find_blocked_periods(store.read_runs()).collect()
    assert (period.first_run_id, period.blocked_runs) == (
        "007",
        1,
    ) and period.blocked_from < period.recovered_at


def test_stored_results_match_last_validated_table_per_run(spark, awkward_dir):
    stored_df = validation.store_validation_results(spark, awkward_dir)
    expected_sql = " UNION ALL ".join(
        f"SELECT '{run_id}', rule_kind, column_name, '{name}', bad_rows, passed FROM {evaluate_full_suite(name)}"
        for run_id, name in (("run_a", "raw_orders"), ("run_b", "source_orders"))
    )
    assert_same_rows(
        stored_df.drop("run_name"), fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(
        re.match(r"\d{8}-\d{6}", name)
        for (name,) in collect_sorted_rows(stored_df, "run_name")
    )


def test_screening_raises_when_rule_cannot_be_evaluated(spark):
    with pytest.raises(ValueError, match="quantity_range"):
        with_violation_reasons(
            create_orders_df(spark, [make_order()]).drop("quantity"), FULL_SUITE
        )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tmp_path):
    raw_df = create_orders_df(
        spark,
        [
            make_order("A"),
            make_order("B"),
            make_order("B", quantity=0),
            make_order(None),
            make_order(None),
        ],
    )
    RawZone(spark, f"{tmp_path}/raw").replace(raw_df)
    assert quarantine_rows(
        spark, f"{tmp_path}/raw", f"{tmp_path}/screened"
    ) == ScreeningCounts(1, 4)
    screened_df = screened_rows_dataset(spark, f"{tmp_path}/screened").read()
    assert_same_rows(screened_df.select(*RAW_COLUMNS), raw_df)
    assert collect_sorted_rows(screened_df.filter("quantity = 0"), "reasons") == [
        (["repeated_order_id", "quantity_range"],)
    ]
    assert validate_raw(spark, f"{tmp_path}/screened/outcome=accepted").passed
