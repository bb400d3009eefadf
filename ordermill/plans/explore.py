"""Exploratory profiling of an orders table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from ordermill.operators.cleaning import cast_orders
from ordermill.operators.profile import (
    profile_columns,
    describe_numbers,
    orders_overview,
    value_counts,
)
from ordermill.schema import AMOUNT_COLUMNS
from ordermill.session import run_concurrently
from ordermill.sources.tables import table_path

SAMPLE_ROWS = 5
_PADDED_WIDTH = 40
_PAGE_ROWS = 1000


def explore(orders: DataFrame) -> dict[str, DataFrame]:
    """Return the report sections keyed by title, each a complete, lazily evaluated DataFrame."""
    return {
        "Overview": orders_overview(orders),
        "Schema and nulls per column": profile_columns(orders),
        "Sample rows": orders.limit(SAMPLE_ROWS),
        "Amounts": describe_numbers(cast_orders(orders), AMOUNT_COLUMNS),
        "Rows per category": value_counts(orders, "category"),
    }


def render_sections(sections: Mapping[str, DataFrame]) -> Iterator[str]:
    """Yield the sections as lines for a terminal or log. No rows or values are truncated; large tables are streamed."""
    spark = next(iter(sections.values())).sparkSession
    first_pages = run_concurrently(
        spark, [partial(df.take, _PAGE_ROWS) for df in sections.values()]
    )
    for (title, df), page in zip(sections.items(), first_pages):
        first_lines = [df.columns, *(list(map(_format_cell, row)) for row in page)]
        widths = [
            min(max(map(len, cells)), _PADDED_WIDTH) for cells in zip(*first_lines)
        ]
        rows = page if len(page) < _PAGE_ROWS else df.toLocalIterator()
        yield title
        for cells in chain([df.columns], (map(_format_cell, row) for row in rows)):
            yield "  " + "  ".join(map(str.ljust, cells, widths)).rstrip()
        yield ""


def save(sections: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write each section to a new Parquet table in ``output_dir``, named by title, e.g. ``rows_per_category``."""
    spark = next(iter(sections.values())).sparkSession
    paths = (
        table_path(output_dir, re.sub(r"\W+", "_", title.lower())) for title in sections
    )
    run_concurrently(
        spark,
        [partial(df.write.parquet, path) for df, path in zip(sections.values(), paths)],
    )


def _format_cell(value: object) -> str:
    """Format a value for display, quoting strings so that padding and line breaks are visible."""
    return (
        "null"
        if value is None
        else repr(value) if isinstance(value, str) else str(value)
    )
