"""Tests for best-fit bin packing with source and cluster constraints."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from ordermill.llm.packing import Piece, pack_best_fit, pack_documents
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

TOKEN_COUNT_SCHEMA = "doc_id long, source string, family long, tokens long"


def pack(df, **options):
    return pack_documents(df, col("tokens"), col("family"), **options)


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_piece_to_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    pieces = [
        Piece(
            n, 1, 0, rng.randint(1, 12), rng.choice("abcd"), rng.choice([None, 0, 1, n])
        )
        for n in range(300)
    ]
    bins, expected = [], []
    for piece in pieces:
        candidate_bins = [
            (-sum(item.length for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(item.length for item in [*bin_items, piece]) <= 20
            and len({item.source for item in [*bin_items, piece]}) <= 2
            and (
                piece.cluster is None
                or piece.cluster not in {item.cluster for item in bin_items}
            )
        ]
        negated_offset, bin_id = min(candidate_bins)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)
        expected.append((bin_id, -negated_offset))
    assert list(pack_best_fit(pieces, capacity=20, max_sources=2)) == expected


def test_sequences_are_valid_and_densely_packed_with_skewed_source_and_cluster(
    spark, as_if_large
):
    rng = random.Random(7)
    rows = [
        (
            n,
            rng.choice(["hot"] * 3 + list("abcde")),
            n * (n % 5 > 0),
            rng.randint(1, 70),
        )
        for n in range(3000)
    ]
    packed_df = pack(
        table(spark, TOKEN_COUNT_SCHEMA, rows),
        capacity=100,
        max_sources=2,
        shard_pieces=1000,
    )
    sequences = defaultdict(list)
    for piece in packed_df.orderBy("offset").collect():
        sequences[piece.bin_id].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate([piece.length for piece in pieces], initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= 100
        assert len({piece.source for piece in pieces}) <= 2
        assert len({piece.cluster for piece in pieces}) == len(pieces)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "source", "cluster", "length") == rows
    )
    assert sum(row[3] for row in rows) / (100 * len(sequences)) > 0.95
    assert_same_rows(
        pack(
            table(spark, TOKEN_COUNT_SCHEMA, rows[::-1]),
            capacity=100,
            max_sources=2,
            shard_pieces=1000,
        ),
        packed_df,
    )


def test_sharding_colocates_small_sources_and_splits_skewed_source(spark):
    rows = [(n, f"site {n // 10}" if n < 4000 else "hot", n, 10) for n in range(8000)]
    packed_rows = pack(
        table(spark, TOKEN_COUNT_SCHEMA, rows),
        capacity=100,
        max_sources=2,
        shard_pieces=1000,
    ).collect()
    assert 10 * len(rows) / (100 * len({piece.bin_id for piece in packed_rows})) > 0.99
    shard_sizes = Counter(piece.bin_id >> 32 for piece in packed_rows)
    assert (
        sum(shard_sizes.values()) == len(rows)
        and len(shard_sizes) == 8
        and max(shard_sizes.values()) < 2000
    )


def test_handles_oversized_empty_duplicate_and_null_id_documents(spark):
    rows = [
        (1, "a", 1, 24),
        (2, None, 2, 5),
        (2, None, 2, 5),
        (None, "a", None, 1),
        (3, "a", 3, 0),
        (4, "a", None, None),
    ]
    packed_df = pack(
        with_conflicting_columns(table(spark, TOKEN_COUNT_SCHEMA, rows)), capacity=10
    )
    assert_same_rows(
        packed_df.select("doc_id", "copy", "start", "length", "bin_id", "offset"),
        [
            (1, 1, 0, 10, 0, 0),
            (1, 1, 10, 10, 1, 0),
            (2, 1, 0, 5, 2, 0),
            (2, 2, 0, 5, 3, 0),
            (1, 1, 20, 4, 2, 5),
            (None, 1, 0, 1, 2, 9),
            (3, 1, 0, 0, None, None),
            (4, 1, 0, 0, None, None),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(table(spark, TOKEN_COUNT_SCHEMA, [])).count() == 0
