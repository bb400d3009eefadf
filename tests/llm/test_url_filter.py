"""Tests for URL rules and for trust and distrust propagation over synthetic link graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermill.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_host_edges,
    classify_urls,
    propagate_trust,
    build_rule_table,
)
from ordermill.llm.web import extract_visible_text
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
}


def build_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/1?q=/es/#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://net/es/x", "net", "/es/x", "net/es/", BLOCK),
        ("http://a.net/es", "a.net", "/es", None, ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("x://Ä.org/a://b.com/\n", "Ä.org", "/a://b.com/\n", None, ALLOW),
        ("http://my-casino.org/", "my-casino.org", "/", None, BLOCK),
        ("http://my-casino.com/", "my-casino.com", "/", "com/", ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [(None, row[0], None) for row in expected])
    )
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, RULES | {"org/": None})
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert collect_sorted_rows(
        classified_df.select("rules", "seed", "carried", "`a.b`").distinct()
    ) == [("extra",) * 4]


def test_classifies_hosts_by_outbound_and_inbound_links(spark, as_if_large):
    links = {
        "library.edu": ["critic.org"],
        "critic.org": ["fraud.biz"],
        "doorway.org": ["fraud.biz"],
        "feeder.org": ["doorway.org"],
        "fraud.biz": ["victim.org"],
        "victim.org": [],
        "affiliate.org": ["uncrawled-poker.net"],
    }
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (1, f"http://{host}/", build_html_links(*targets))
            for host, targets in links.items()
        ],
    )
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, {"edu/": ALLOW, "fraud.biz/": BLOCK})
    )
    assert {
        row.host for row in classified_df.filter(col("verdict") == BLOCK).collect()
    } == {
        "fraud.biz",
        "doorway.org",
        "feeder.org",
        "affiliate.org",
    }


def test_trust_scores_match_linear_system_solution(spark):
    rng, num_hosts = random.Random(1), 30
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(70)
    } | {(i, 0) for i in range(1, 20)}
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1

    def solve_scores(link_matrix: np.ndarray, seed_hosts: list[int]) -> np.ndarray:
        transition_matrix = link_matrix / np.maximum(
            link_matrix.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition_matrix.T,
            np.isin(np.arange(num_hosts), seed_hosts),
        )

    seeds_df = table(
        spark, "host int, seed string", [(3, ALLOW), (4, ALLOW), (0, BLOCK), (5, None)]
    )
    scores_df = propagate_trust(
        table(spark, "host int, target int", edges),
        seeds_df,
        damping=0.4,
        tolerance=1e-3,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *host_scores in scores_df.collect():
        actual[host] = host_scores
    assert actual == pytest.approx(
        np.column_stack(
            [solve_scores(adjacency, [3, 4]), solve_scores(adjacency.T, [0])]
        ),
        abs=1e-3,
    )


def test_host_edges_include_only_followable_external_links(spark):
    html = (
        "<A class=x HREF='//B.org'>1</A><a href=/local>2</a><a href=\"http://a.org/self\">3</a>"
        '<a href="http://c.org" rel="nofollow">4</a><img src="http://d.org/i.png"><a data-href="http://e.org">5</a>'
    )
    long_page = "<a " * 200_000 + build_html_links("last.org", "last.org")
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a.org/", html), (2, "http://a.org/2", long_page), (3, None, html)],
    )
    assert collect_sorted_rows(build_host_edges(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "last.org"),
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            table(spark, PAGE_SCHEMA, []), build_rule_table(spark, {})
        ).count()
        == 0
    )


def test_visible_text_has_one_line_per_block_element(spark):
    html = '<script>x="</p>"</script><!-- <p>no</p> --><h1>A <b>bold</b> one</h1> <p>1 &lt; 2 &amp;lt; 3 < 4<br>end'
    text_df = table(spark, "html string", [[html], [None]]).select(
        extract_visible_text(col("html"))
    )
    assert collect_sorted_rows(text_df) == [
        ("\nA bold one\n1 < 2 &lt; 3 < 4\nend",),
        (None,),
    ]
