"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every document. Link documents with identical shingle sets and keep one representative per set.
2. Split the sketches into LSH bands. Merge band buckets with the same minimum document id into one candidate
   bucket (the ``circle`` column), so duplicates are compared a few times instead of once per band.
3. Within a task, filter a bucket's candidate pairs by estimated similarity and verify the rest on their full
   sets. Emit only edges that merge two components, so there are never more edges than documents.
4. Hash buckets too large for one task into blocks twice, which connects a large cluster in linear time.
   Compare documents that remain unconnected, but could still match, against every block of the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from ordermill.functions.rows import union_by_name
from ordermill.functions.text import column_named
from ordermill.llm.columns import PASSTHROUGH_COLUMN, nest_columns, unnest_columns
from ordermill.llm.set_sketch import (
    NUM_REGISTERS,
    band_width,
    estimate_similarity,
    hash_shingles,
    sketch,
)
from ordermill.llm.tasks import map_groups, map_partitions
from ordermill.operators.duplicates import connected_components
from ordermill.operators.joins import Lookup
from ordermill.sources.scratch import materialize

# Probability that a pair exactly at the threshold shares no band. More similar pairs are missed far less often.
_FALSE_NEGATIVE_RATE = 1e-6
# Skip verification when a candidate's estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6
# A document uses one slot of block capacity per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2000


def group_near_duplicates(
    documents: DataFrame,
    *,
    min_percent: int = 80,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.
    ``component_id`` is the minimum id in the connected component, and that document is kept. ``block_size`` is
    the approximate number of documents a task holds at once; it does not affect recall.

    Null texts and texts without words have no shingles, match nothing and are kept. Long texts are not
    truncated. Rows with the same id are treated as one document with the matches of all its texts. Rows with a
    null id match nothing, are kept and have a null component. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    matcher = _SimilarityMatcher(
        min_percent, shingle_words, band_width(min_percent / 100, _FALSE_NEGATIVE_RATE)
    )
    text = column_named(text_column)
    texts = documents.select(column_named(id_column).cast("long"), xxhash64(text), text)
    texts = texts.toDF("doc_id", "text_hash", "text")
    sketch_schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, registers binary"
    sketches = materialize(map_partitions(texts, matcher.sketch_rows, sketch_schema))

    exact_edges, unique_sketches = _deduplicate_shingle_sets(sketches)
    components = _find_components(
        exact_edges, unique_sketches, texts, matcher, block_size
    )
    grouped = _add_component_id(sketches.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", **options: int | str
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving the input columns.

    Rows with the same id are also deduplicated. All rows with a null id are kept.
    """
    groups = group_near_duplicates(documents, id_column=id_column, **options).dropna(
        subset=["doc_id"]
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    keyed_docs = nest_columns(documents, doc_id=column_named(id_column).cast("long"))
    duplicate_lookup = Lookup(
        duplicate_ids, ["doc_id"], "count", repeated_ids=count_if("kept")
    )
    deduplicated = duplicate_lookup.join_onto(keyed_docs, "left_anti")
    if duplicate_lookup.measures["repeated_ids"]:
        rows_by_id = (
            duplicate_lookup.join_onto(keyed_docs).filter("kept").groupBy("doc_id")
        )
        deduplicated = union_by_name(
            deduplicated,
            rows_by_id.agg(
                min_by(PASSTHROUGH_COLUMN, to_json(PASSTHROUGH_COLUMN)).alias(
                    PASSTHROUGH_COLUMN
                )
            ),
        )
    return unnest_columns(deduplicated, {})


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Similarity settings and the executor-side operations that use them."""

    min_percent: int
    shingle_words: int
    band_width: int

    @property
    def bands(self) -> int:
        return NUM_REGISTERS // self.band_width

    def sketch_rows(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            shingles = hash_shingles(text, self.shingle_words)
            yield doc_id, text_hash, len(shingles), xxhash.xxh3_128_digest(
                shingles
            ), sketch(shingles).tobytes()

    def shingle_rows(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, text in rows:
            shingles = hash_shingles(text, self.shingle_words)
            yield *keys, len(shingles), shingles.view(np.int64)

    def link_block(self, _block: int, rows: list[tuple]) -> Iterator[tuple[int, int]]:
        """Yield an edge for each verified match that merges two components in the block."""
        ids, components, sketches, texts = zip(*rows)
        components = np.array(components)
        registers = np.frombuffer(b"".join(sketches), np.uint8).reshape(
            len(rows), NUM_REGISTERS
        )
        sets = _BlockShingleSets(
            [hash_shingles(text, self.shingle_words) for text in texts]
        )
        for i in range(len(rows) - 1):
            unconnected = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            candidates = (
                self._likely(i, unconnected, registers, sets.sizes)
                if len(unconnected)
                else unconnected
            )
            if not len(candidates):
                continue
            overlap = sets.common(i, candidates)
            is_match = 100 * overlap >= self.min_percent * (
                sets.sizes[i] + sets.sizes[candidates] - overlap
            )
            for j in candidates[is_match]:
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    yield ids[i], ids[j]

    def _likely(
        self,
        index: int,
        candidates: np.ndarray,
        registers: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` that share a band with row ``index`` and pass the estimated similarity cutoff."""
        register_matches = (registers[candidates] == registers[index])[
            :, : self.bands * self.band_width
        ]
        candidates = candidates[
            register_matches.reshape(-1, self.bands, self.band_width)
            .all(axis=2)
            .any(axis=1)
        ]
        threshold = self.min_percent / 100
        cutoff = threshold - _ESTIMATE_MARGIN * math.sqrt(
            (threshold * (1 - threshold) + 1 / NUM_REGISTERS) / NUM_REGISTERS
        )
        return candidates[
            estimate_similarity(
                registers[index], sizes[index], registers[candidates], sizes[candidates]
            )
            >= cutoff
        ]


class _BlockShingleSets:
    """A block's shingle sets, encoded as dense integer ids for vectorized one-to-many intersections."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, self.sizes.cumsum()[:-1])
        self._marked = np.zeros(len(unique_shingles), bool)

    def common(self, index: int, candidates: np.ndarray) -> np.ndarray:
        self._marked[self._sets[index]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marked[self._sets[index]] = False
        return np.add.reduceat(
            is_shared,
            self.sizes[candidates].cumsum() - self.sizes[candidates],
            dtype=np.int64,
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from duplicates to the minimum id with the same shingle set, and those representatives' sketches."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    set_stats = valid_sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("least"), count("*").alias("copies")
    )
    joined = Lookup(
        set_stats.filter(col("copies") > 1), ["set_digest"], "copies"
    ).join_onto(valid_sketches, "left")
    is_duplicate = coalesce(col("doc_id") != col("least"), lit(False))
    return joined.filter(is_duplicate).select("doc_id", "least"), joined.filter(
        ~is_duplicate
    ).drop(*set_stats.columns)


def _build_candidate_buckets(
    sketches: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return one row per candidate bucket (``circle``) and member, with the block slots it uses (``places``)."""
    width, band = matcher.band_width, col("band")
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(matcher.bands - 1)))
    )
    bucket = xxhash64(band, substring("registers", band * width + 1, width))
    entries = banded.select(bucket.alias("bucket"), "doc_id", "n_shingles")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("circle"), count("*").alias("entries")
    )
    collisions = Lookup(
        buckets.filter(col("entries") > 1), ["bucket"], "entries"
    ).shuffle_onto(entries)
    return collisions.groupBy("circle", "doc_id").agg(
        ceil(F.max("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    )


def _find_components(
    exact_edges: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    matcher: _SimilarityMatcher,
    block_size: int,
) -> Lookup:
    """Return a lookup from each matched ``doc_id`` to the ``root`` of its connected component."""
    members = materialize(_build_candidate_buckets(sketches, matcher))
    contents = _join_texts_to_sketches(
        sketches.join(members, "doc_id", "left_semi"), texts
    )

    bucket_sizes = members.groupBy("circle").agg(
        count("*").alias("members"), _count_required_blocks(col("places"), block_size)
    )
    with_sizes = Lookup(bucket_sizes, ["circle"], "members").join_onto(members)
    components = _build_component_lookup(
        exact_edges, _verify_candidates(_assign_blocks(with_sizes), contents, matcher)
    )

    large_bucket_members = _add_component_id(
        with_sizes.filter(col("blocks") > 1).select(*members.columns), components
    )
    unresolved, max_outliers = _find_multi_component_buckets(large_bucket_members)
    if max_outliers > block_size:
        unresolved, max_outliers = _find_multi_component_buckets(
            _filter_cross_component_candidates(unresolved, contents, matcher)
        )
    if not max_outliers:
        return components
    return _build_component_lookup(
        components.table,
        _verify_candidates(
            _assign_block_pairs(unresolved, block_size), contents, matcher
        ),
    )


def _join_texts_to_sketches(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` and ``registers`` of the sketched documents, with duplicate rows removed."""
    sketch_counts = sketches.groupBy("doc_id", "text_hash", "registers").count()
    sketch_lookup = Lookup(
        sketch_counts,
        ["doc_id", "text_hash"],
        "count",
        repeated=count_if(col("count") > 1),
    )
    contents = sketch_lookup.join_onto(texts).drop("count")
    return materialize(
        contents.distinct() if sketch_lookup.measures["repeated"] else contents
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to a block in its bucket, and again with a second salt if the bucket has multiple blocks."""
    salted = members.withColumn(
        "deal", explode(sequence(lit(1), least("blocks", lit(2))))
    )
    block = xxhash64("circle", "deal", _hash_to_block("deal"))
    return salted.select(
        block.alias("block"), "doc_id", col("doc_id").alias("component_id")
    )


def _count_required_blocks(
    slots: Column, block_size: int, name: str = "blocks"
) -> Column:
    return ceil(F.sum(least(slots, lit(block_size))) / block_size).alias(name)


def _hash_to_block(*salt: str) -> Column:
    return pmod(xxhash64("circle", "doc_id", *salt), col("blocks"))


def _verify_candidates(
    assignments: DataFrame, contents: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    block_rows = assignments.join(contents, "doc_id").select(
        "block", "doc_id", "component_id", "registers", "text"
    )
    return map_groups(block_rows, matcher.link_block, "doc_id long, other_id long")


def _build_component_lookup(known_edges: DataFrame, new_edges: DataFrame) -> Lookup:
    return Lookup(
        connected_components(known_edges.union(new_edges)).toDF("doc_id", "root"),
        ["doc_id"],
    )


def _add_component_id(documents: DataFrame, components: Lookup) -> DataFrame:
    return (
        components.join_onto(documents, "left")
        .withColumn("component_id", coalesce("root", "doc_id"))
        .drop("root")
    )


def _find_multi_component_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the maximum outlier count of any bucket.

    Each member is tagged with its bucket's largest component (``main``). Outliers are the members outside it.
    """
    members = materialize(members.drop("main"))
    bucket_stats = (
        members.groupBy("circle", "component_id")
        .count()
        .groupBy("circle")
        .agg(
            max_by("component_id", struct("count", "component_id")).alias("main"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    bucket_lookup = Lookup(
        bucket_stats.filter(col("strays") > 0),
        ["circle"],
        "members",
        most_strays=F.max("strays"),
    )
    return (
        bucket_lookup.join_onto(members).drop("members", "strays"),
        bucket_lookup.measures["most_strays"] or 0,
    )


def _filter_cross_component_candidates(
    members: DataFrame, contents: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Keep the members that share enough shingles with other components for a match to be possible.

    A match requires a minimum overlap given the two set sizes, and the smallest set in the bucket is a lower
    bound on the other set's size, so this filter has no false negatives. It prunes buckets caused by a passage
    shared across unrelated documents, or by a template that each document fills in differently.
    """
    documents = (
        members.select("doc_id", "component_id").distinct().join(contents, "doc_id")
    )
    keys = ["doc_id", "text_hash", "component_id"]
    schema = "doc_id long, text_hash long, component_id long, size long, shingles array<long>"
    sets = materialize(
        map_partitions(documents.select(*keys, "text"), matcher.shingle_rows, schema)
    )
    entries = sets.select(*keys, "size", explode("shingles").alias("shingle"))
    spans_components = F.min("component_id") < F.max("component_id")
    shingles = entries.groupBy("shingle").agg(
        spans_components.alias("crosses"), count("*").alias("entries")
    )
    shared_entries = Lookup(
        shingles.filter("crosses"), ["shingle"], "entries"
    ).shuffle_onto(entries, "left_semi")

    size = col("size")
    overlap = col("count")
    min_percent = matcher.min_percent
    eligible_docs = (
        shared_entries.groupBy("doc_id", "text_hash", size)
        .count()
        .filter(100 * overlap >= min_percent * size)
    )
    candidates = materialize(members.join(eligible_docs, "doc_id"))
    bucket_stats = candidates.groupBy("circle").agg(
        F.min(size).alias("least"), count("*").alias("members")
    )
    with_stats = Lookup(bucket_stats, ["circle"], "members").join_onto(candidates)
    return (
        with_stats.filter(
            100 * overlap >= min_percent * (size + col("least") - overlap)
        )
        .select(*members.columns)
        .distinct()
    )


def _assign_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to block pairs so that each outlier block is compared with every block in its bucket.

    Outliers are the members outside the bucket's main component, and they take the lowest block indices.
    Pairs of main-component blocks are skipped because they are already connected.
    """
    is_outlier = col("component_id") != col("main")
    bucket_sizes = members.groupBy("circle").agg(
        count("*").alias("members"),
        _count_required_blocks(
            when(is_outlier, col("places")).otherwise(0), block_size, "stray_blocks"
        ),
        _count_required_blocks(
            when(is_outlier, 0).otherwise(col("places")), block_size, "main_blocks"
        ),
    )
    outlier_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    with_sizes = Lookup(bucket_sizes, ["circle"], "members").join_onto(members)
    with_sizes = with_sizes.withColumn(
        "blocks", when(is_outlier, outlier_blocks).otherwise(main_blocks)
    )
    block_index = when(is_outlier, 0).otherwise(outlier_blocks) + _hash_to_block()
    paired_blocks = sequence(
        lit(0), outlier_blocks + when(is_outlier, main_blocks).otherwise(0) - 1
    )
    pair_key = xxhash64(
        "circle", least(block_index, "partner"), greatest(block_index, "partner")
    )
    return with_sizes.withColumn("partner", explode(paired_blocks)).select(
        pair_key.alias("block"), "doc_id", "component_id"
    )
