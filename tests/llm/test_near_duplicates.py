"""Tests for SetSketch, and for near-duplicate clustering against a brute-force pairwise reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ordermill.llm import set_sketch
from ordermill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_words,
    cluster_by_brute_force,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def generate_random_hashes(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, dtype=np.uint64)


@pytest.mark.parametrize("sizes", [(0, 3), (1, 1), (2, 5000), (700, 900)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    first, second = (
        generate_random_hashes(size, seed) for seed, size in enumerate(sizes)
    )
    merged = set_sketch.merge(set_sketch.sketch(first), set_sketch.sketch(second))
    assert (merged == set_sketch.sketch(np.concatenate([first, second]))).all()


@pytest.mark.parametrize(
    ("shared", "own", "other"),
    [(17, 3, 0), (800, 100, 100), (100, 50, 250), (0, 40, 40)],
)
def test_similarity_estimate_is_unbiased_and_as_precise_as_minhash(shared, own, other):
    jaccard = shared / (shared + own + other)
    estimates = []
    for seed in range(60):
        hashes = generate_random_hashes(shared + own + other, seed)
        first = set_sketch.sketch(hashes[: shared + own])
        second = set_sketch.sketch(hashes[own:])
        estimates.extend(
            set_sketch.estimate_similarity(
                first, shared + own, second[None], np.array([shared + other])
            )
        )
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.012)
    assert (
        np.std(estimates)
        < 0.01 + (jaccard * (1 - jaccard) / set_sketch.NUM_REGISTERS) ** 0.5
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = generate_text(104).split(" ")
    rows = [
        (7, " ".join(words)),
        (3, " ".join(words[:89])),
        (5, " ".join(words[:77])),
        (1, " ".join(words[16:])),
    ]
    grouped_df = group_near_duplicates(documents(spark, rows), min_percent=85)
    assert collect_sorted_rows(grouped_df) == [
        (1, 84, 1, True),
        (3, 85, 3, True),
        (5, 73, 3, False),
        (7, 100, 3, False),
    ]


@pytest.mark.parametrize(("percent", "block_size"), [(85, 500), (85, 6), (80, 2)])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, request, percent, block_size
):
    if block_size == 6:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    borderline_texts = [
        replace_words(generate_text(150, "loose"), rng.sample(range(150), 1 + n % 3), n)
        for n in range(70)
    ]
    near_identical_texts = [
        replace_words(generate_text(400, "tight"), [n], n) for n in range(30)
    ]
    chained_texts = [
        " ".join(generate_text(300, "chain").split(" ")[start : start + 100])
        for start in range(0, 200, 7)
    ]
    shared_prefix_texts = [
        f"{generate_text(100, 'passage')} {generate_text(25, n)}" for n in range(30)
    ]
    texts = (
        borderline_texts
        + near_identical_texts
        + chained_texts
        + shared_prefix_texts
        + [borderline_texts[0]] * 40
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    grouped_df = group_near_duplicates(
        documents(spark, rows), min_percent=percent, block_size=block_size
    )
    assert_same_rows(grouped_df, cluster_by_brute_force(rows, percent))


def test_edge_case_texts_match_brute_force(spark):
    long_text = generate_text(120_000)
    short_texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO\n",
        "one two two",
        "Ä",
        "ä",
        "a\u00a0b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    rows = list(
        enumerate(
            [
                *short_texts,
                long_text,
                replace_words(long_text, range(0, 120_000, 100)),
                long_text[:500_000],
            ]
        )
    )
    grouped_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), min_percent=85
    )
    assert_same_rows(grouped_df, cluster_by_brute_force(rows, 85))


def test_keeps_one_row_per_cluster_and_all_rows_with_null_ids(spark):
    text = generate_text(100)
    other_text = generate_text(100, 1)
    rows = [
        (2, text),
        (2, text),
        (3, replace_words(text, [0])),
        (None, text),
        (None, text),
        (4, other_text),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "Kept") == [
        (doc_id, "extra") for doc_id in (2, 4, 5, 6, None, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
