"""Exact maximum inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one coordinate that places it on a sphere
of radius M, and queries are augmented with 0. Then distance² = |query|² + M² - 2 * score,
so the nearest neighbour has the highest score.

Vectors are hash-partitioned into shards. Each shard has its own tree, stored as one DataFrame row per page.
Each task searches one tree for one block of queries, and Spark merges the per-shard results.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.text import column_named
from ordermill.llm.tasks import map_groups
from ordermill.sources.scratch import materialize_with_metrics

_PAGE_SCHEMA = (
    "shard long, number long, sphere double, ids array<long>, components array<long>, "
    "parent_distances array<double>, radii array<double>, children array<long>"
)
_RESULT_COLUMNS = ("query_id", "vec_id", "score")
_FAN_OUT = 32
# Squared norm limits below which any inner product fits exactly in a long and a double, respectively.
_LONG_RANGE, _DOUBLE_RANGE = 2.0**62, 2.0**52
# Widen bounds by this fraction of the maximum distance so rounding errors never prune a result or a tie.
_PRUNING_TOLERANCE = 1e-6
# Number of priority buckets for lower bounds, so queries with similar bounds visit a page in one batch.
_QUEUE_STEPS = 8
_NO_SCORE = np.iinfo(np.int64).min + 1


class Page(NamedTuple):
    """An M-tree node with one entry per vector. Leaf nodes have zero radii and no children."""

    number: int
    sphere: float
    ids: np.ndarray
    components: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null, non-finite and out-of-range values become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _LONG_RANGE, floor(scaled))

    return transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_size: int = 16384,
    page_size: int = 128,
) -> DataFrame:
    """Build a sharded M-tree index over integer vectors, one row per page. The index can be saved and reused.

    Rows with a null id are dropped, as are vectors that are null, contain a null, or have a norm large enough
    (2³¹) to overflow scores. Duplicate ids keep the lexicographically greatest vector. Shorter vectors,
    including empty ones, are zero-padded. Empty input returns no pages. Other columns are ignored.
    """
    sharded, _ = _partition_vectors(
        vectors, id_column, vector_column, "shard", shard_size
    )
    return map_groups(sharded, partial(_index_shard, page_size=page_size), _PAGE_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id, rank, vec_id, score``.

    Ties are broken by ascending ``vec_id``. Invalid, duplicate and short query vectors are handled as in
    ``build_index``. Returns no rows if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    index, metrics = materialize_with_metrics(index, last_shard=F.max("shard"))
    queries, num_blocks = _partition_vectors(
        queries, id_column, vector_column, "block", block_size
    )
    trees = index.withColumn("block", _explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    query_blocks = queries.withColumn(
        "shard", _explode_range((metrics["last_shard"] or 0) + 1)
    ).groupBy("shard", "block")

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(pages, query_block, k, skip_own_id)

    matches = trees.cogroup(query_blocks).applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Iterator[Page]:
    """Yield the pages of one M-tree in breadth-first order, assigning each vector to its nearest pivot."""
    squared_norms = _squared_norms(vectors)
    max_squared_norm = float(squared_norms.max())
    points = np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
    queue = deque([(0, np.arange(len(ids)), np.zeros(len(ids)))])
    page_count = 1
    while queue:
        page_id, members, parent_dists = queue.popleft()
        entries, radii, children = (
            np.arange(len(members)),
            np.zeros(len(members)),
            np.arange(0),
        )
        if len(members) > page_size:
            fan_out = min(_FAN_OUT, page_size, 2 * len(members) // page_size)
            entries, groups = map(
                list, zip(*_split_points(points[members], max(fan_out, 2)))
            )
            child_dists = [
                _distances(points[members[group]], points[members[pivot]])
                for pivot, group in zip(entries, groups)
            ]
            radii = np.array([dists.max() for dists in child_dists])
            children = page_count + np.arange(len(groups))
            queue.extend(
                zip(
                    children.tolist(), (members[group] for group in groups), child_dists
                )
            )
            page_count += len(groups)
        indices = members[entries]
        yield Page(
            page_id,
            max_squared_norm,
            ids[indices],
            vectors[indices].ravel(),
            parent_dists[entries],
            radii,
            children,
        )


class TreeSearch:
    """Best-first search of one tree for a block of queries. ``computed`` counts the inner products evaluated."""

    def __init__(
        self,
        pages: list[Page],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own_id: bool,
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._skip_own_id = skip_own_id
        self._ceilings = _squared_norms(queries) + pages[0].sphere
        self._scale = math.sqrt(2 * self._ceilings.max()) or 1.0
        self._queries = (
            queries.astype(np.float64)
            if self._ceilings.max() < _DOUBLE_RANGE
            else queries
        )
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0

    def run(self) -> TreeSearch:
        """Visit pages in lower-bound order, skipping queries whose top-k results the page cannot improve."""
        tiebreaker = count()
        queue = [
            (
                0,
                next(tiebreaker),
                0,
                0.0,
                np.arange(len(self._queries)),
                np.zeros(len(self._queries)),
            )
        ]
        while queue:
            *_, page_id, radius, query_idx, parent_dists = heappop(queue)
            page = self._pages[page_id]
            in_range = parent_dists - radius <= self._reach[query_idx]
            query_idx = query_idx[in_range]
            parent_dists = parent_dists[in_range]
            # Prune entries with the triangle inequality, using only precomputed distances.
            is_candidate = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
                <= self._reach[query_idx, None]
            )
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(query_idx):
                continue
            vectors = page.components.reshape(len(page.ids), self._queries.shape[1])[
                entries
            ]
            scores = (
                self._queries[query_idx] @ vectors.T.astype(self._queries.dtype)
            ).astype(np.int64)
            self.computed += scores.size
            if not len(page.children):
                self._offer(query_idx, page.ids[entries], scores)
                continue
            for entry, distances in zip(entries, self._distances(query_idx, scores.T)):
                child = page.children[entry]
                radius = page.radii[entry]
                buckets = np.ceil(
                    np.maximum(distances - radius, 0) * _QUEUE_STEPS / self._scale
                )
                for bucket in np.unique(buckets):
                    in_bucket = buckets == bucket
                    heappush(
                        queue,
                        (
                            bucket,
                            next(tiebreaker),
                            child,
                            radius,
                            query_idx[in_bucket],
                            distances[in_bucket],
                        ),
                    )
        return self

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._skip_own_id:
            scores[self._query_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        filled_idx = query_idx[self.scores[query_idx, -1] != _NO_SCORE]
        self._reach[filled_idx] = (
            self._distances(filled_idx, self.scores[filled_idx, -1])
            + _PRUNING_TOLERANCE * self._scale
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._ceilings[query_idx] - 2.0 * scores, 0))


def _partition_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    partition_column: str,
    target_size: int,
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors by id and assign them to hash partitions of about ``target_size`` rows.

    Returns the vectors, with their partition number in ``partition_column``, and the number of partitions.
    """
    rows = df.select(
        column_named(id_column).cast("long"),
        column_named(vector_column).cast("array<long>"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_rows = rows.toDF("id", "vector").filter(
        col("id").isNotNull() & (squared_norm < _LONG_RANGE)
    )
    deduped = valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))
    deduped, metrics = materialize_with_metrics(deduped, rows=F.count("*"))
    num_partitions = max(1, math.ceil(metrics["rows"] / target_size))
    return (
        deduped.select(
            pmod(xxhash64("id"), lit(num_partitions)).alias(partition_column),
            "id",
            "vector",
        ),
        num_partitions,
    )


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(stop - 1)))


def _index_shard(shard: int, rows: list[tuple], page_size: int) -> Iterator[tuple]:
    ids, vectors = zip(*sorted(rows))
    for page in bulk_load(
        np.array(ids), _to_matrix(vectors, max(map(len, vectors))), page_size
    ):
        yield shard, *page


def _search_shard(
    tree: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not tree.num_rows or not query_block.num_rows:
        return pa.table(dict.fromkeys(_RESULT_COLUMNS, np.zeros(0, np.int64)))
    tree = tree.sort_by("number")
    pages = list(
        map(Page._make, zip(*(tree[name].to_numpy() for name in Page._fields)))
    )
    query_ids = query_block["id"].to_numpy()
    queries = _to_matrix(
        query_block["vector"].to_numpy(), len(pages[0].components) // len(pages[0].ids)
    )
    k = min(k, sum(len(page.ids) for page in pages))
    result = TreeSearch(pages, query_ids, queries, k, skip_own_id).run()
    has_score = result.scores != _NO_SCORE
    columns = (
        np.repeat(query_ids, has_score.sum(axis=1)),
        result.ids[has_score],
        result.scores[has_score],
    )
    return pa.table(dict(zip(_RESULT_COLUMNS, columns)))


def _split_points(points: np.ndarray, num_groups: int) -> list[tuple[int, np.ndarray]]:
    """Choose pivots by farthest-first traversal and return each pivot with the indices of its nearest points.

    If the split is heavily skewed, as happens with duplicate points, sort by pivot and distance and split
    into equal-sized groups instead.
    """
    pivots, assignments, min_dists = (
        [],
        np.zeros(len(points), int),
        np.full(len(points), np.inf),
    )
    while len(pivots) < num_groups and min_dists.max() > 0:
        pivots.append(int(min_dists.argmax()))
        distances = _distances(points, points[pivots[-1]])
        assignments[distances < min_dists] = pivots[-1]
        min_dists = np.minimum(min_dists, distances)
    if np.bincount(assignments).max() > 0.9 * len(points):
        return [
            (group[0], group)
            for group in np.array_split(
                np.lexsort((min_dists, assignments)), num_groups
            )
        ]
    return [(pivot, np.flatnonzero(assignments == pivot)) for pivot in pivots]


def _to_matrix(vectors: np.ndarray | tuple[list[int], ...], dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:dim]
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - point))
