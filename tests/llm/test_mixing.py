"""Tests for water-filling budget allocation and sampling to per-source targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    explode_copies,
    water_fill,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens long"
WEIGHT_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (1.0, [30.0, 300.0, 670.0, 0.0, 0.0]),
        (0.01, [6.25, 2.5, 1.25, 0.0, 0.0]),
        (9.0, [30.0, 300.0, 2400.0, 0.0, 0.0]),
    ],
    ids=["one clamp leads to the next", "none clamped", "all clamped"],
)
def test_water_fill_redistributes_excess_until_targets_are_feasible(
    spark, budget, targets
):
    sources = [(10, 5.0), (100, 2.0), (800, 1.0), (0, 5.0), (90, None)]
    targets_df = water_fill(
        table(spark, "source_size long, weight double", sources), budget, max_epochs=3
    )
    assert_same_rows(
        targets_df, [(*source, target) for source, target in zip(sources, targets)]
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (
            n,
            rng.choices(["hot", "small", "b", None], [20, 1, 6, 6])[0],
            rng.randrange(101),
        )
        for n in range(900)
    ]
    docs_df = table(spark, TOKEN_COUNT_SCHEMA, rows)
    weights_df = table(
        spark,
        WEIGHT_SCHEMA,
        [("hot", 1.0), ("small", 5.0), ("b", 2.0), (None, 1.0), (None, 1.0)],
    )
    mixed_df = mix_sources(docs_df, weights_df, col("tokens"))
    token_sum = F.sum(col("size") * col("copies"))
    source_stats = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(token_sum, F.min("copies"), F.max("copies"))
        .collect()
    )
    for (
        source,
        source_size,
        target,
        sampled_tokens,
        min_copies,
        max_copies,
    ) in source_stats:
        assert abs(sampled_tokens - target) <= 50
        assert max_copies - min_copies <= 1 and max_copies <= 3
        assert (target == 3 * source_size) == (source == "small")
    assert sum(source.target for source in source_stats) == pytest.approx(
        sum(row[2] for row in rows)
    )
    assert_same_rows(
        mix_sources(docs_df.repartition(7), weights_df, col("tokens")), mixed_df
    )


def test_different_seeds_sample_different_documents(spark):
    docs_df = table(spark, TOKEN_COUNT_SCHEMA, [(n, "a", 1) for n in range(40)])
    weights_df = table(spark, WEIGHT_SCHEMA, [("a", 1.0)])
    first, second = (
        collect_sorted_rows(
            explode_copies(
                mix_sources(docs_df, weights_df, col("tokens"), budget=0.5, seed=seed)
            )
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 20 and first != second


def test_handles_duplicates_nulls_and_invalid_values(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (None, "a", 2),
        (2, "a", None),
        (3, "a", -7),
        (4, "unweighted", 10),
        (5, None, 0),
    ]
    weights_df = table(
        spark,
        WEIGHT_SCHEMA,
        [("a", 1.0), (None, 1.0), ("unweighted", float("nan")), ("absent", 9.0)],
    )
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, TOKEN_COUNT_SCHEMA, rows)),
        weights_df,
        col("tokens"),
    )
    expected = [
        (1, 4, 2),
        (1, 4, 2),
        (None, 2, 2),
        (2, 0, 2),
        (3, 0, 2),
        (4, 10, 0),
        (5, 0, 0),
    ]
    assert_same_rows(mixed_df.select("doc_id", "size", "copies"), expected)
    assert (
        collect_sorted_rows(explode_copies(mixed_df), "draw", "epochs")
        == [("extra", "extra")] * 10
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(1, source, 1) for source in (None, "é", "src2", "src10", "Z", "Z")],
    )
    expected = [("Z", 5.0), ("src10", 2.0), ("src2", 1.0), ("é", 5.0), (None, 2.0)]
    assert_same_rows(assign_cyclic_weights(docs_df, (5, 2, 1)), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, TOKEN_COUNT_SCHEMA, [])
    assert (
        mix_sources(
            empty_df, assign_cyclic_weights(empty_df, (1,)), col("tokens")
        ).count()
        == 0
    )
