"""Tests for per-site boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

from ordermill.llm.line_dedup import drop_boilerplate_lines
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

PAGE_SCHEMA = "host string, text string"


def test_drops_only_lines_exceeding_per_site_ratio(spark, either_ansi_mode):
    expected = [
        ("a", "menu\none\nhalf\n\n menu\r", "one\nhalf\n", 2),
        ("a", "menu\nhalf\n", "half\n", 1),
        ("a", "menu", "", 1),
        ("a", None, None, 0),
        ("b", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0),
        ("b", "", "", 0),
        ("alone", "its only page", "its only page", 0),
        (None, "twin", "", 1),
        (None, "twin", "", 1),
    ]
    pages_df = with_conflicting_columns(
        table(
            spark,
            f"{PAGE_SCHEMA}, before string",
            [(*row[:2], row[1]) for row in expected],
        )
    )
    cleaned_df = drop_boilerplate_lines(pages_df, max_ratio=0.5, min_pages=2)
    assert_same_rows(
        cleaned_df.select("host", "before", "text", "n_dropped_lines"), expected
    )
    assert cleaned_df.columns == [*pages_df.columns, "n_lines", "n_dropped_lines"]
    assert collect_sorted_rows(
        cleaned_df.select("site", "lines", "boilerplate").distinct()
    ) == [("extra",) * 3]


def test_skewed_sites_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    pages = [
        (
            rng.choice(["hot"] * 5 + list("abcde")),
            [str(int(rng.paretovariate(0.5))) for _ in range(8)],
        )
        for _ in range(600)
    ]
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter((host, line) for host, lines in pages for line in set(lines))
    boilerplate = {
        (host, line)
        for (host, line), count in line_counts.items()
        if count >= 5 and count / page_counts[host] > 0.05
    }
    expected = [
        (host, "\n".join(line for line in lines if (host, line) not in boilerplate))
        for host, lines in pages
    ]
    cleaned_df = drop_boilerplate_lines(
        table(spark, PAGE_SCHEMA, [(host, "\n".join(lines)) for host, lines in pages])
    )
    assert_same_rows(cleaned_df.select("host", "text"), expected)


def test_drops_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(map(str, range(60_000)))
    pages_df = table(
        spark, PAGE_SCHEMA, [("a", f"{boilerplate}\nown {i}") for i in range(2)]
    )
    cleaned_df = drop_boilerplate_lines(pages_df, min_pages=2)
    assert collect_sorted_rows(cleaned_df) == [
        ("a", f"own {i}", 60_001, 60_000) for i in range(2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(table(spark, PAGE_SCHEMA, [])).count() == 0
