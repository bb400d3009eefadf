"""Tests for the built-in corpus queries against the sample tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from ordermill.llm import queries
from tests.llm.corpus import get_executed_plan
from tests.support import assert_matches_sql, fetch_sql_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


@pytest.mark.parametrize(
    ("query", "table", "effect"),
    [
        (queries.url_verdicts, "pages", "verdict = 'block' AND rule IS NULL"),
        (queries.pages_without_boilerplate, "pages", "n_dropped_lines > 0"),
        (queries.source_mix, "documents", "copies = 2"),
        (queries.quality_verdicts, "documents", "NOT kept AND NOT base_failed"),
        (queries.document_licenses, "documents", "size(licenses) > 0"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_preserves_row_count_without_python_udfs(
    spark, sample_dir, query, table, effect
):
    # Only the larger sample has hosts with enough pages to detect boilerplate.
    tables_dir = (
        str(Path(sample_dir).with_name("sf0.1")) if table == "pages" else sample_dir
    )
    result_df = query(spark, tables_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    row_count, affected_count = result_df.selectExpr(
        "count(*)", f"count_if({effect})"
    ).first()
    assert [(row_count,)] == fetch_sql_rows(tables_dir, f"SELECT count(*) FROM {table}")
    assert 0 < affected_count < row_count


def test_url_verdicts_prunes_html_column(spark, sample_dir):
    assert "html" not in get_executed_plan(queries.url_verdicts(spark, sample_dir))
