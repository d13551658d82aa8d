"""Exact top-k search that prunes with segment statistics at several resolutions.

Split two vectors into the same segments of n components, with means m, m' and standard deviations
s, s'. Summed over the segments,

    inner product    <= n (m m' + s s')
    squared distance >= n ((m - m')^2 + (s - s')^2)

and both bounds tighten as the segments get shorter. A pair is pruned at the coarsest resolution
at which it cannot reach the query's current k-th best score. Only the remaining candidates are
scored exactly.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, transform, when
from pyspark.sql.types import IntegralType

from landloom.llm import vectors
from landloom.llm.vectors import BLOCK_VALUES, Hits, to_matrix, pair_products

METRICS = ("inner_product", "squared_distance")

_FIRST_TILE, _LARGEST_TILE = 32, 4096

# Above this fraction of a tile's pairs, one dense matrix product is cheaper than gathering pairs.
_DENSE_SHARE = 1 / 32

# Each bound is widened by this value squared times both norms, which exceeds any rounding error.
_TOLERANCE = 1e-5

# Integer scores saturate at this magnitude.
_INT64_MAX = 2**63 - 1


def quantize(df: DataFrame, scale: float) -> DataFrame:
    """Keep finite vectors and map each x to floor(scale * x), as a double to avoid overflow."""

    def safe_floor(value: Column) -> Column:
        return when(F.abs(value) < 2.0**53, floor(value).cast("double")).otherwise(
            value
        )

    quantized = transform("embedding", lambda x: safe_floor(x.cast("double") * scale))
    return vectors.filter_finite_vectors(df).withColumn("embedding", quantized)


def exact_top_k(
    entries: DataFrame,
    queries: DataFrame,
    k: int = 5,
    metric: str = "inner_product",
    segment_sizes: Sequence[int] = (16, 4, 2),
    block_values: int = BLOCK_VALUES,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding its own id.

    Entries are ranked by highest inner product or lowest squared distance, with ties broken by
    the smaller id. Scores are exact longs if both tables hold integers, or doubles declared as
    ``whole_numbers``. Vectors may have any magnitude; an overflow error is raised only if a
    returned exact score does not fit in a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids resolve to the greatest vector, and shorter vectors are zero-padded. If there are fewer
    than ``k`` entries, all are returned, so empty input returns no rows. Other columns are ignored.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    by_distance = metric == "squared_distance"
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (entries, queries)
    )
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    is_exact = whole_numbers or element_type == "long"

    def prepare_vectors(df: DataFrame) -> DataFrame:
        widened = col("embedding").cast(f"array<{element_type}>")
        return vectors.clean_vectors(df).withColumn("embedding", widened)

    entries, queries = prepare_vectors(entries), prepare_vectors(queries)
    n_entries, width = vectors.count_and_width(entries)
    block_rows = vectors.rows_per_block(entries, n_entries, width, block_values)
    hits = vectors.search_blocks(
        *vectors.assign_blocks(entries, queries, math.ceil(n_entries / block_rows)),
        functools.partial(_BlockSearcher, k, by_distance, is_exact, segment_sizes),
        f"query_id long, vec_id long, score {'long' if is_exact else 'double'}",
    )
    ranked_df = vectors.rank_hits(hits, k)
    if is_exact:
        error = "raise_error('the score of ' || query_id || ' and ' || vec_id || ' exceeds a long')"
        checked_score = expr(f"IF(abs(score) < {_INT64_MAX}, score, {error})")
        ranked_df = ranked_df.withColumn("score", checked_score)
    return ranked_df.withColumn("score", F.abs("score")) if by_distance else ranked_df


def segment_statistics(matrix: np.ndarray, segment_size: int) -> np.ndarray:
    """Return summary vectors whose inner products upper-bound those of the rows of ``matrix``.

    Each holds the segment means and standard deviations, scaled by the square root of the segment
    size, plus a slack term for rounding error. The last segment may be shorter than the others.
    """
    matrix = matrix.astype(np.float64)
    starts = np.arange(0, matrix.shape[1], segment_size)
    sizes = np.diff(starts, append=matrix.shape[1])
    means = np.add.reduceat(matrix, starts, axis=1) / sizes
    scatter = np.add.reduceat(
        (matrix - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    slack = _TOLERANCE * np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.hstack([means * np.sqrt(sizes), np.sqrt(scatter), slack])


def filter_candidate_pairs(
    query_levels: Sequence[np.ndarray],
    entry_levels: Sequence[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose inner product bound meets ``thresholds`` at every level."""
    levels = list(zip(query_levels, entry_levels))
    is_candidate = np.ones(thresholds.shape, bool)
    while levels and np.count_nonzero(is_candidate) > _DENSE_SHARE * is_candidate.size:
        query_stats, entry_stats = levels.pop(0)
        is_candidate &= query_stats @ entry_stats.T >= thresholds
    query_idx, entry_idx = np.nonzero(is_candidate)
    for query_stats, entry_stats in levels:
        mask = (
            pair_products(query_stats, entry_stats, query_idx, entry_idx)
            >= thresholds[query_idx, entry_idx]
        )
        query_idx = query_idx[mask]
        entry_idx = entry_idx[mask]
    return query_idx, entry_idx


class _VectorBatch(NamedTuple):
    """Input vectors (``given``), their cast to the score type (``values``), and squared norms.

    As longs, ``values`` and ``squares`` are valid only where the floating-point squared norms in
    ``rough`` rule out overflow.
    """

    given: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    rough: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int, is_exact: bool) -> _VectorBatch:
        matrix = to_matrix(batch["embedding"], width)
        values = matrix.clip(-(2**62), 2**62).astype(np.int64) if is_exact else matrix
        squared_norms = (
            np.einsum("ij,ij->i", x, x) for x in (values, matrix.astype(np.float64))
        )
        return cls(matrix, values, *squared_norms)


class _BlockSearcher:
    """Top-k search over one block of entries. Distances are negated so higher is always better."""

    def __init__(
        self,
        k: int,
        by_distance: bool,
        is_exact: bool,
        sizes: Sequence[int],
        block: pa.RecordBatch,
    ) -> None:
        self._k = k
        self._by_distance = by_distance
        self._is_exact = is_exact
        self._sizes = sizes
        self._ids = block["vec_id"].to_numpy()
        self._entries = _VectorBatch.of(block, 1, is_exact)
        self._levels = [segment_statistics(self._entries.given, size) for size in sizes]

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        width = self._entries.given.shape[1]
        query_ids = queries["vec_id"].to_numpy()
        query_batch = _VectorBatch.of(queries, width, self._is_exact)
        query_levels = [
            segment_statistics(query_batch.given[:, :width], size)
            for size in self._sizes
        ]
        top_k = Hits(
            np.zeros(0, np.intp),
            np.zeros(0, np.intp),
            np.zeros(0, query_batch.values.dtype),
        )
        kth_scores = np.full(len(query_ids), -np.inf)

        # Tiles double in size, so most pairs are pruned against a nearly final k-th best score.
        tile_start = 0
        while tile_start < len(self._ids):
            tile = slice(
                tile_start,
                tile_start + min(max(tile_start, _FIRST_TILE), _LARGEST_TILE),
            )
            thresholds = self._needed_products(
                kth_scores, query_batch.rough, self._entries.rough[tile]
            )
            query_idx, entry_idx = filter_candidate_pairs(
                query_levels, [level[tile] for level in self._levels], thresholds
            )
            entry_idx = entry_idx + tile_start
            scores = self._scores(query_batch, query_idx, entry_idx)
            mask = (scores >= kth_scores[query_idx]) & (
                query_ids[query_idx] != self._ids[entry_idx]
            )
            tile_hits = Hits(query_idx[mask], entry_idx[mask], scores[mask])
            top_k = Hits(*map(np.concatenate, zip(top_k, tile_hits))).best(
                self._k, self._ids
            )
            n_hits = np.bincount(top_k.query, minlength=len(query_ids))
            has_k_hits = n_hits == self._k
            kth_scores[has_k_hits] = top_k.score[np.cumsum(n_hits)[has_k_hits] - 1]
            tile_start = tile.stop
        return pa.record_batch(
            {
                "query_id": query_ids[top_k.query],
                "vec_id": self._ids[top_k.entry],
                "score": top_k.score,
            }
        )

    def _scores(
        self, queries: _VectorBatch, query_idx: np.ndarray, entry_idx: np.ndarray
    ) -> np.ndarray:
        entries = self._entries
        scores = pair_products(
            queries.values[:, : entries.values.shape[1]],
            entries.values,
            query_idx,
            entry_idx,
        )
        if self._by_distance:
            scores = np.minimum(
                2 * scores - queries.squares[query_idx] - entries.squares[entry_idx], 0
            )
        may_overflow = self._is_exact & (
            queries.rough[query_idx] + entries.rough[entry_idx] >= 2.0**61
        )
        for i in np.flatnonzero(may_overflow):
            operands = (
                map(int, row)
                for row in (queries.given[query_idx[i]], entries.given[entry_idx[i]])
            )
            terms = itertools.zip_longest(*operands, fillvalue=0)
            exact_score = sum(
                -((x - y) ** 2) if self._by_distance else x * y for x, y in terms
            )
            scores[i] = max(-_INT64_MAX, min(exact_score, _INT64_MAX))
        return scores

    def _needed_products(
        self,
        kth_scores: np.ndarray,
        query_sq_norms: np.ndarray,
        entry_sq_norms: np.ndarray,
    ) -> np.ndarray:
        """Return the inner product each pair needs to match its query's k-th best score."""
        if not self._by_distance:
            return np.broadcast_to(
                kth_scores[:, None], (len(kth_scores), len(entry_sq_norms))
            )
        sq_norm_sums = np.add.outer(query_sq_norms, entry_sq_norms) * (
            1 - _TOLERANCE**2
        )
        return (kth_scores[:, None] + sq_norm_sums) / 2
