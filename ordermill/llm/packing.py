"""Pack documents into fixed-length training sequences with little padding and no unnecessary splits.

Uses best-fit bin packing in decreasing order of difficulty, with two constraints: a sequence holds at most one
member of each duplicate cluster, so the model does not learn to copy, and has a limited number of sources.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.text import column_named
from ordermill.llm.tasks import map_groups
from ordermill.operators.joins import Lookup
from ordermill.operators.ordering import with_row_numbers
from ordermill.sources.scratch import materialize

_RESULT_SCHEMA = "doc_id long, copy long, start long, length long, source string, cluster long, bin_id long, offset long"
# Sources are sharded in chunks of about this many pieces, enough to fill bins without mixing in many other sources.
_PIECES_PER_CHUNK = 64


class Piece(NamedTuple):
    doc_id: int | None
    copy: int
    start: int
    length: int
    source: str | None
    cluster: int | None


@dataclass
class _Bin:
    """A bin's remaining capacity (``room``) and bitmasks of the ``sources`` and ``clusters`` it contains."""

    room: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    documents: DataFrame,
    size: Column,
    cluster: Column,
    *,
    capacity: int = 2048,
    max_sources: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
    shard_pieces: int = 8192,
) -> DataFrame:
    """Return one row per document piece, with its sequence's ``bin_id`` and its ``offset`` in that sequence.

    ``size`` is the document's token or word count, and ``cluster`` is an integer id shared by duplicates. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder; ``start`` and ``length`` locate
    each piece in its document. Sources are hashed in small chunks to shards of about ``shard_pieces`` pieces, so
    large sources spread across all shards and small ones stay colocated. Each shard is packed by one task. The
    result is independent of input partitioning.

    A document with a null, zero or negative size gets one row of length 0 and no bin. A null cluster never
    conflicts, and a null source is treated as a regular source. Rows with duplicate or null ids are all packed
    and distinguished by a 1-based ``copy`` number. Best-fit ties go to the oldest bin. Empty input returns no
    rows. Other columns are ignored.
    """
    if capacity < 1 or max_sources < 1:
        raise ValueError("capacity and max_sources must be 1 or more")
    doc_sizes = documents.select(
        column_named(id_column).cast("long").alias("doc_id"),
        column_named(source_column).cast("string").alias("source"),
        cluster.cast("long").alias("cluster"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    piece_count = greatest(ceil(col("size") / capacity), lit(1))
    doc_sizes = materialize(doc_sizes)
    numbered_docs = with_row_numbers(
        doc_sizes, ["source", "cluster", "size", "row"], "copy", ["doc_id"]
    )
    starts = sequence(lit(0), (piece_count - 1) * capacity, lit(capacity))
    pieces = numbered_docs.withColumn("start", explode(starts))
    pieces = pieces.withColumn(
        "length", least(col("size") - col("start"), lit(capacity))
    )
    source_counts = doc_sizes.groupBy("source").agg(F.sum(piece_count).alias("pieces"))
    pack_shard = partial(_pack_shard, capacity=capacity, max_sources=max_sources)
    return map_groups(
        _assign_shards(pieces, source_counts, shard_pieces), pack_shard, _RESULT_SCHEMA
    )


def pack_best_fit(
    pieces: list[Piece], capacity: int, max_sources: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each piece, in input order.

    Open bins are sorted by remaining capacity. The search starts at the fullest bin that fits the piece
    and scans forward until a bin satisfies the cluster and source constraints.
    """
    source_masks = _build_bitmasks({piece.source for piece in pieces})
    cluster_masks = _build_bitmasks(
        cluster
        for cluster, count in _count_pieces_by_cluster(pieces).items()
        if count > 1
    )
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for piece in pieces:
        source_mask = source_masks[piece.source]
        cluster_mask = cluster_masks.get(piece.cluster, 0)
        for position in range(
            bisect_left(open_bins, (piece.length, 0)), len(open_bins)
        ):
            target_bin = bins[open_bins[position][1]]
            if (
                not target_bin.clusters & cluster_mask
                and (target_bin.sources | source_mask).bit_count() <= max_sources
            ):
                bin_index = open_bins.pop(position)[1]
                break
        else:
            bin_index, target_bin = len(bins), _Bin(capacity)
            bins.append(target_bin)
        yield bin_index, capacity - target_bin.room
        target_bin.room -= piece.length
        target_bin.sources |= source_mask
        target_bin.clusters |= cluster_mask
        if target_bin.room:
            insort(open_bins, (target_bin.room, bin_index))


def _assign_shards(
    pieces: DataFrame, source_counts: DataFrame, shard_pieces: int
) -> DataFrame:
    """Prepend a ``shard`` column to the pieces, using the per-source piece counts in ``source_counts``."""
    count_lookup = Lookup(
        source_counts, ["source"], "pieces", total=sum_or_zero("pieces")
    )
    chunk = pmod(
        xxhash64("doc_id", "copy", "start"),
        ceil(col("pieces") / min(_PIECES_PER_CHUNK, shard_pieces)),
    )
    shard = pmod(
        xxhash64("source", chunk),
        lit(max(1, math.ceil(count_lookup.measures["total"] / shard_pieces))),
    )
    return count_lookup.join_onto(pieces).select(shard.alias("shard"), *Piece._fields)


def _pack_shard(
    shard: int, rows: list[tuple], capacity: int, max_sources: int
) -> Iterator[tuple]:
    pieces = list(map(Piece._make, rows))
    yield from ((*piece, None, None) for piece in pieces if not piece.length)
    sorted_pieces = _sort_by_packing_difficulty(
        [piece for piece in pieces if piece.length], capacity
    )
    for piece, (bin_index, offset) in zip(
        sorted_pieces, pack_best_fit(sorted_pieces, capacity, max_sources)
    ):
        yield *piece, shard << 32 | bin_index, offset


def _sort_by_packing_difficulty(pieces: list[Piece], capacity: int) -> list[Piece]:
    """Sort by descending difficulty: the fraction of a bin a piece fills plus the fraction of bins its duplicates block."""
    cluster_counts = _count_pieces_by_cluster(
        [piece for piece in pieces if piece.length < capacity]
    )
    min_bins = sum(piece.length for piece in pieces) / capacity

    def sort_key(piece: Piece) -> tuple:
        difficulty = (
            piece.length / capacity
            + (cluster_counts.get(piece.cluster, 1) - 1) / min_bins
        )
        return (
            -difficulty,
            piece.doc_id is None,
            piece.doc_id or 0,
            piece.copy,
            piece.start,
        )

    return sorted(pieces, key=sort_key)


def _count_pieces_by_cluster(pieces: list[Piece]) -> Counter[int]:
    return Counter(piece.cluster for piece in pieces if piece.cluster is not None)


def _build_bitmasks(values: Iterable[object]) -> dict[object, int]:
    return {value: 1 << index for index, value in enumerate(values)}
