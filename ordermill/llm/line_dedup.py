"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices.

Frequency is computed per site, so a small site's footer is removed even if it is rare in the corpus,
while the same line is kept on a site that uses it only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.rows import with_columns_once
from ordermill.functions.text import column_named
from ordermill.llm.columns import (
    PASSTHROUGH_COLUMN,
    WHITE_SPACE,
    WORD_PATTERN,
    nest_columns,
    bind_once,
    null_to_empty,
    unnest_columns,
)
from ordermill.operators.joins import Lookup, lookup_join
from ordermill.sources.scratch import materialize


def drop_boilerplate_lines(
    pages_df: DataFrame,
    *,
    site_column: str = "host",
    text_column: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 5,
) -> DataFrame:
    """Remove site boilerplate from each text and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    A line is boilerplate if it appears on more than ``max_ratio`` of the site's pages and on at least ``min_pages``.
    Without that minimum, a single-page site would lose all its content. Lines are split on line feeds and compared
    by a 64-bit hash after trimming whitespace. Blank lines are kept.

    Pages with a null site are grouped as one site. Null and empty texts count as pages and are left unchanged;
    boilerplate-only pages are kept with empty text. Texts are never truncated. Duplicate rows count as separate
    pages. Empty input produces empty output. Other columns are kept unless an output column has the same name.
    """
    site = column_named(site_column)
    text = column_named(text_column)
    boilerplate_df = _find_boilerplate_lines(
        pages_df.select(site.alias("site"), text.alias("text")), max_ratio, min_pages
    )
    # Regardless of site size, the collected list is bounded by the average lines per page divided by max_ratio.
    site_boilerplate_df = boilerplate_df.groupBy("site", "site_pages").agg(
        sort_array(collect_list("line")).alias("boilerplate")
    )
    joined_df = Lookup(site_boilerplate_df, ["site"], "site_pages").join_onto(
        nest_columns(pages_df, site=site), "left"
    )
    joined_df = joined_df.withColumn(
        "lines", split(col(PASSTHROUGH_COLUMN)[text_column], "\n")
    )

    lines = col("lines")
    boilerplate = col("boilerplate")
    content = F.filter(
        lines,
        lambda line: ~bind_once(
            _hash_line(line), lambda line_hash: _sorted_contains(boilerplate, line_hash)
        ),
    )
    cleaned_df = with_columns_once(
        joined_df, {"content": when(boilerplate.isNull(), lines).otherwise(content)}
    )
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "content")
    )
    return unnest_columns(
        cleaned_df,
        {
            text_column: array_join("content", "\n"),
            "n_lines": n_lines,
            "n_dropped_lines": n_lines - n_kept,
        },
    )


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each boilerplate ``line`` hash with its ``site`` and the site's page count (``site_pages``)."""
    non_blank_lines = F.filter(
        split(null_to_empty(col("text")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Append one null sentinel per page so that a single pass counts both lines and pages for each site.
    line_hashes = array_append(
        array_distinct(transform(non_blank_lines, _hash_line)), lit(None).cast("long")
    )
    counts_df = (
        pages_df.select("site", explode_outer(line_hashes).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    frequent_df = materialize(counts_df.filter(col("count") >= min_pages))
    page_counts_df = frequent_df.filter(col("line").isNull()).select(
        "site", col("count").alias("site_pages")
    )
    candidates_df = lookup_join(
        frequent_df.filter(col("line").isNotNull()), page_counts_df, ["site"]
    )
    return candidates_df.filter(col("count") / col("site_pages") > max_ratio)


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(WHITE_SPACE)))


def _sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Check membership in a sorted array by binary search, avoiding quadratic time on long, boilerplate-heavy pages."""

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, next_index) <= value, next_index).otherwise(
            index
        )

    exponents = sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0))
    return sorted_values[aggregate(exponents, lit(0), advance_index)] == value
