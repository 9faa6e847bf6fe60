"""Exact top-k inner product search over integer vectors, pruned by segment statistics.

Over a segment of ``n`` components with means ``m`` and standard deviations ``s``, the squared
distance between two vectors is at least ``n * ((m1 - m2)**2 + (s1 - s2)**2)`` (Hwang et al., 2012).
The score is ``(|q|**2 + |x|**2 - |q - x|**2) / 2``, so this lower bound on the distance gives the
upper bound ``n * (m1 * m2 + s1 * s2)`` on the score. Shorter segments give tighter bounds, and only
the pairs that pass pruning at every segment length are scored exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.ranking import top_n_per_key
from flagfall.workspace import checkpoint

SEGMENT_LENGTHS = (16, 4, 2)

_CANDIDATES_PER_BATCH = 512
_PAIRS_PER_BATCH = 2_048
_NO_SCORE = -(2**63) + 1

# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` value x to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    large enough that a score could overflow 64 bits. Duplicate ids are resolved by keeping the
    lexicographically greatest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < float(2**62))
    )
    vectors = valid.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return top_n_per_key(vectors, ["vec_id"], [F.desc("vector")]).drop("place")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    query_block: int = 1_024,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. They are hash-partitioned by id into
    blocks of roughly the given row counts, and each task searches one candidate block for one query
    block. Neither side is broadcast, and duplicate vectors do not cause skew.

    Self-matches are excluded by id, and ties go to the smaller ``vec_id``. Shorter vectors,
    including empty ones, are zero-padded. A query with fewer than ``k`` candidates returns all of
    them, and the result is empty if either input is.
    """
    if k < 1 or not segment_lengths:
        raise ValueError("k must be positive, and there must be a segment length")
    queries, candidates = (
        checkpoint(df.select("vec_id", "vector")) for df in (queries, candidates)
    )
    n_blocks = {
        "row": max(1, ceil(queries.count() / query_block)),
        "column": max(1, ceil(candidates.count() / candidate_block)),
    }

    def group_by_tile(
        vectors: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return vectors.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), n_blocks[hash_axis])
            .cast("int")
            .alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[replica_axis] - 1))).alias(
                replica_axis
            ),
        ).groupBy("row", "column")

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return search_tile(tile_queries, tile_candidates, k, segment_lengths)[0]

    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    tile_hits = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    top_hits = top_n_per_key(tile_hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, segment_lengths: Sequence[int]
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` hits in this tile and the number of pairs scored exactly."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left, right = _to_padded_matrices([queries, candidates], lcm(*segment_lengths))
    query_stats = [segment_statistics(left, length) for length in segment_lengths]
    top_hits = _TopKAccumulator(len(left), k)

    # Start with small batches and double them to establish a pruning threshold early.
    start = n_scored = 0
    while start < len(right):
        batch = slice(start, start + min(max(start, k), _CANDIDATES_PER_BATCH))
        # Candidates are sorted by id, so later ones lose ties and must exceed the threshold.
        rows, columns = _prune_candidates(
            query_stats, right[batch], segment_lengths, top_hits.bar() + 1.0
        )
        scores = _inner_products(left, right[batch], rows, columns)
        hit_ids = candidate_ids[batch][columns]
        is_eligible = (scores > top_hits.bar()[rows]) & (hit_ids != query_ids[rows])
        top_hits.add(rows[is_eligible], hit_ids[is_eligible], scores[is_eligible])
        start = batch.stop
        n_scored = n_scored + len(scores)

    rows, ranks = np.nonzero(top_hits.scores != _NO_SCORE)
    result = [query_ids[rows], top_hits.ids[rows, ranks], top_hits.scores[rows, ranks]]
    return pa.table(result, names=["query_id", "vec_id", "score"]), n_scored


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so inner products bound the score."""
    segments = vectors.astype(np.float64).reshape(
        len(vectors), vectors.shape[1] // length, length
    )
    stats = np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
    slack = np.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(stats, axis=1, keepdims=True)
    return np.hstack([stats, slack])


class _TopKAccumulator:
    """Tracks the running top ``k`` scores and ids for each query, in rank order."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def bar(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        k = self.ids.shape[1]
        rows = np.concatenate([updated_rows.repeat(k), rows])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_indices],
            scores[top_indices],
        )


def _prune_candidates(
    query_stats: list[np.ndarray],
    vectors: np.ndarray,
    lengths: Sequence[int],
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose upper bounds reach ``min_scores``.

    Each level only evaluates vectors that still belong to an unpruned pair.
    """
    rows = np.arange(len(min_scores))
    columns = np.arange(len(vectors))
    active_mask = np.ones((len(rows), len(columns)), bool)
    for stats, length in zip(query_stats, lengths, strict=True):
        rows = rows[active_mask.any(axis=1)]
        columns = columns[active_mask.any(axis=0)]
        bounds = stats[rows] @ segment_statistics(vectors[columns], length).T
        active_mask = bounds >= min_scores[rows, None]
    row_indices, column_indices = np.nonzero(active_mask)
    return rows[row_indices], columns[column_indices]


def _inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = np.einsum(
            "ij,ij->i", left.take(rows[batch], 0), right.take(cols[batch], 0)
        )
    return scores


def _to_padded_matrices(tables: Sequence[pa.Table], multiple: int) -> list[np.ndarray]:
    """Return each table's vectors zero-padded to one width, as int32 if no score can overflow."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    values = [vectors.flatten().to_numpy() for vectors in list_arrays]
    width = multiple * ceil(max(arr.max(initial=1) for arr in lengths) / multiple)
    max_abs = max(int(np.abs(arr).max(initial=0)) for arr in values)
    dtype = np.int32 if width * max_abs**2 < 2**31 else np.int64
    matrices = [np.zeros((len(arr), width), dtype) for arr in lengths]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices
