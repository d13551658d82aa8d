"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Vectors are L2-normalised, so the smallest distance corresponds to the highest cosine similarity.
Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's *cell*. A query uses a heap to probe cells in order of their summed centroid distances
until it has enough candidates, which are then reranked by exact cosine similarity. See Babenko and
Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, count, lit, xxhash64

from landloom.llm import vectors
from landloom.llm.batches import (
    sizes_to_offsets,
    changes,
    list_array,
    segment_ids,
    concat_ranges,
    runs,
)
from landloom.llm.vectors import BLOCK_VALUES, Hits, to_matrix, pair_products
from landloom.runtime import materialize

_ENTRIES_PER_CELL = 8
_KMEANS_PASSES = 10
_ROWS_PER_BATCH = 4096
_HITS_SCHEMA = "query_id long, vec_id long, score double, cell int"


class Codebooks(NamedTuple):
    """Equal-sized sets of centroids for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _normalize_and_split(embeddings, self.first.shape[1])

    def cells(self, embeddings: pa.Array) -> np.ndarray:
        first_codes, second_codes = map(
            _nearest_centroids, self.halves(embeddings), self
        )
        return (first_codes * len(self.second) + second_codes).astype(np.int32)

    def distances(
        self, embeddings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per vector, the squared distances from each half to its codebook's centroids."""
        for halves in zip(*self.halves(embeddings)):
            yield tuple(
                ((codebook - half) ** 2).sum(axis=1)
                for codebook, half in zip(self, halves)
            )


class MultiIndex(NamedTuple):
    """Codebooks, indexed ``entries`` (``vec_id, embedding, cell``) and the entry count per cell."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray


def build_index(
    df: DataFrame, sample_rows: int = 32_768, max_centroids: int = 1024
) -> MultiIndex:
    """Index every row, fitting the codebooks on at most ``sample_rows`` rows sampled by id hash.

    Each codebook has at most ``max_centroids`` centroids, so the cell table sent to every task has
    at most ``max_centroids ** 2`` cells. Beyond eight times that many rows, cells grow in size
    rather than in number.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped from
    both the index and the queries. Duplicate ids keep the greatest vector. Shorter vectors are
    zero-padded, and other columns are ignored.
    """
    df = _nonzero_vectors(df)
    n_rows, dim = vectors.count_and_width(df)
    n_centroids = min(max(math.isqrt(n_rows // _ENTRIES_PER_CELL), 1), max_centroids)
    sample = _sample(df, sample_rows).toArrow()["embedding"].combine_chunks()
    halves = _normalize_and_split(sample, max(math.ceil(dim / 2), 1))
    codebooks = Codebooks(*(_fit_centroids(half, n_centroids) for half in halves))

    cell_udf = arrow_udf(
        lambda embeddings: pa.array(codebooks.cells(embeddings)), "int"
    )
    entries = materialize(df.withColumn("cell", cell_udf("embedding")), "multi-index")
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(n_centroids**2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


def search(
    index: MultiIndex,
    queries: DataFrame,
    n_candidates: int,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine as ``query_id, rank, vec_id, score``.

    The nearest cells are probed until they hold at least ``n_candidates`` and more than ``k``
    entries. All of these are candidates except the one with the query's own id. Ties go to the
    smaller id, and an empty index returns no rows.
    Adjacent cells are packed into one block, and oversized cells are hash-partitioned over several.
    """
    codebooks, entries, sizes = index
    dim = 2 * codebooks.first.shape[1]
    block_rows = vectors.rows_per_block(entries, int(sizes.sum()), dim, block_values)
    first_block = sizes_to_offsets(sizes)[:-1] // block_rows
    n_blocks = np.maximum(sizes // block_rows, 1)
    layout = entries.sparkSession.createDataFrame(
        pa.table(
            {
                "cell": np.arange(len(sizes)),
                "first_block": first_block,
                "n_blocks": n_blocks,
            }
        )
    )
    block_entries = entries.join(broadcast(layout), "cell").selectExpr(
        *entries.columns, "first_block + pmod(xxhash64(vec_id), n_blocks) AS block"
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = sizes.tolist()
        for batch in batches:
            for row, distances in enumerate(codebooks.distances(batch["embedding"])):
                cells = nearest_cells(*distances, cell_sizes, max(n_candidates, k + 1))
                cells = np.sort(np.array(cells, np.int32))
                blocks = concat_ranges(first_block[cells], n_blocks[cells])
                starts = np.flatnonzero(changes(blocks))
                cell_lists = list_array(
                    cells.repeat(n_blocks[cells]), np.append(starts, len(blocks))
                )
                copies = batch.take(np.full(len(starts), row)).append_column(
                    "cells", cell_lists
                )
                yield copies.append_column("block", pa.array(blocks[starts]))

    schema = "vec_id long, embedding array<double>, cells array<int>, block long"
    n_partitions = entries.sparkSession.sparkContext.defaultParallelism
    probes = (
        _nonzero_vectors(queries)
        .repartition(n_partitions, "vec_id")
        .mapInArrow(route_queries, schema)
    )
    hits = vectors.search_blocks(
        block_entries, probes, functools.partial(_BlockReranker, k=k), _HITS_SCHEMA
    )
    return vectors.rank_hits(hits.drop("cell"), k)


def nearest_cells(
    first_dists: np.ndarray,
    second_dists: np.ndarray,
    cell_sizes: list[int],
    n_entries: int,
) -> list[int]:
    """Return the nearest non-empty cells, stopping once they hold ``n_entries`` entries.

    Cells are ordered by ``first_dists[i] + second_dists[j]``.
    """
    rows = np.argsort(first_dists, kind="stable")
    columns = np.argsort(second_dists, kind="stable")
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    rows = (rows * len(second_dists)).tolist()
    columns = columns.tolist()
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    cells = []
    while heap and n_entries > 0:
        _, i, j = heapq.heappop(heap)
        if size := cell_sizes[cell := rows[i] + columns[j]]:
            cells.append(cell)
            n_entries -= size
        if j + 1 < len(column_dists):
            heapq.heappush(heap, (row_dists[i] + column_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[i + 1] + column_dists[0], i + 1, 0))
    return cells


def brute_force_search(index: MultiIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find exact neighbours by a blockwise full scan, with :func:`search` columns plus ``cell``."""
    n_rows = int(index.cell_sizes.sum())
    dim = 2 * index.codebooks.first.shape[1]
    block_rows = vectors.rows_per_block(index.entries, n_rows, dim, BLOCK_VALUES)
    n_blocks = math.ceil(n_rows / block_rows)
    blocks = vectors.assign_blocks(index.entries, _nonzero_vectors(queries), n_blocks)
    hits = vectors.search_blocks(
        *blocks, functools.partial(_BlockReranker, k=k), _HITS_SCHEMA
    )
    return vectors.rank_hits(hits, k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, lit(True).alias("is_found")), join_keys, "left"
    )
    n_found, n_expected = joined.agg(count("is_found"), count("*")).first()
    return n_found / n_expected if n_expected else 1.0


def candidates_for_recall(
    index: MultiIndex,
    queries: DataFrame,
    target_recall: float = 0.96,
    k: int = 5,
    sample_queries: int = 512,
) -> int:
    """Estimate the number of candidates a search needs to reach ``target_recall``.

    Runs a brute-force search for at most ``sample_queries`` queries, which should be held out from
    later searches. With no queries, returns the total number of entries.
    """
    sample = _sample(_nonzero_vectors(queries), sample_queries).toArrow()
    ground_truth = brute_force_search(
        index, queries.sparkSession.createDataFrame(sample), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    candidate_counts = [k + 1 if len(ground_truth) else index.cell_sizes.sum()]
    all_distances = index.codebooks.distances(sample["embedding"].combine_chunks())
    for query_id, distances in zip(sample["vec_id"].to_numpy(), all_distances):
        cell_dists = np.add.outer(*distances).ravel()
        radii = cell_dists[true_cells[query_ids == query_id]]
        candidate_counts.extend(
            index.cell_sizes[cell_dists <= radius].sum() for radius in radii
        )
    return int(np.quantile(candidate_counts, target_recall, method="higher"))


class _BlockReranker:
    """Reranks the entries in each query's ``cells``, or all entries if that column is absent."""

    def __init__(self, entries: pa.RecordBatch, k: int) -> None:
        entries = entries.select(["vec_id", "embedding", "cell"]).sort_by("cell")
        self._k = k
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._rows, self._norms = _scale_rows(to_matrix(entries["embedding"], 1))

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        dim = self._rows.shape[1]
        rows, norms = _scale_rows(to_matrix(queries["embedding"], dim))
        rows = rows[:, :dim]
        approx_scores = np.full((len(query_ids), len(self._ids)), -np.inf, np.float32)
        for query_idx, entry_slice in self._visits(queries):
            products = rows[query_idx] @ self._rows[entry_slice].T
            approx_scores[query_idx, entry_slice] = products / np.outer(
                norms[query_idx], self._norms[entry_slice]
            )
        approx_scores[query_ids[:, None] == self._ids] = -np.inf

        # Matmul rounding varies by position, so rescore pairwise anything near or above the k-th.
        kth = max(approx_scores.shape[1] - self._k, 0)
        cutoff = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, [kth]], -1) - 1e-6
        )
        query, entry = np.nonzero(approx_scores >= cutoff)
        score = pair_products(rows, self._rows, query, entry) / (
            norms[query] * self._norms[entry]
        )
        top_k = Hits(query, entry, score).best(self._k, self._ids)
        return pa.record_batch(
            [
                query_ids[top_k.query],
                self._ids[top_k.entry],
                top_k.score,
                self._cells[top_k.entry],
            ],
            ["query_id", "vec_id", "score", "cell"],
        )

    def _visits(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray | slice, slice]]:
        """Yield query indices paired with the slice of entries to score them against."""
        if "cells" not in queries.schema.names:
            for start in range(0, len(self._ids), _ROWS_PER_BATCH):
                yield slice(None), slice(start, start + _ROWS_PER_BATCH)
            return
        cells = queries["cells"].flatten().to_numpy()
        order = np.argsort(cells)
        cells, query_idx = (
            cells[order],
            segment_ids(queries["cells"].value_lengths().to_numpy())[order],
        )
        for start, stop in runs(cells):
            bounds = (
                self._cells.searchsorted(cells[start], side)
                for side in ("left", "right")
            )
            yield query_idx[start:stop], slice(*bounds)


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    valid_df = vectors.clean_vectors(df).filter("exists(embedding, x -> x != 0)")
    return valid_df.withColumn("embedding", col("embedding").cast("array<double>"))


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id"), "vec_id").limit(size)


def _scale_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rows scaled by powers of two, along with their norms.

    The scaling is exact and keeps squared values within floating-point range.
    """
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.sqrt(np.einsum("ij,ij->i", rows, rows))


def _normalize_and_split(
    embeddings: pa.Array, half_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, norms = _scale_rows(to_matrix(embeddings, 2 * half_dim))
    rows /= norms[:, None]
    return rows[:, :half_dim], rows[:, half_dim : 2 * half_dim]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(sq_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means on deduplicated points, so a frequent point gets only one centroid."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points[:n_centroids], (n_centroids, points.shape[1]))
    for _ in range(_KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        sums = np.stack(
            [np.bincount(labels, column, n_centroids) for column in points.T], axis=1
        )
        counts = np.bincount(labels, minlength=n_centroids)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
