"""Shared vector search utilities for input cleaning, block-partitioned search and ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from landloom.llm.batches import runs
from landloom.llm.tables import deduplicate_by_id

# Approximate number of vector components per block. A task holds one block in memory at a time.
BLOCK_VALUES = 2 << 20

_QUERIES_PER_BATCH = 256
_PAIR_VALUES_PER_BATCH = 1 << 17


class Hits(NamedTuple):
    """Scored (query, entry) pairs, identified by row index."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray

    def best(self, k: int, entry_ids: np.ndarray) -> Hits:
        """Return the top ``k`` hits per query by descending score, breaking ties by smaller id."""
        order = np.lexsort((entry_ids[self.entry], -self.score, self.query))
        query_idx = self.query[order]
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return Hits(*(column[top_k] for column in self))


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id, embedding`` for non-null vectors whose components are all finite."""
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return df.filter(is_finite).select(col("vec_id").cast("long"), "embedding")


def clean_vectors(df: DataFrame) -> DataFrame:
    """Drop non-finite vectors and null ids, then deduplicate by id, keeping the maximum vector."""
    return deduplicate_by_id(filter_finite_vectors(df), "vec_id", "embedding")


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    n_rows, width = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return n_rows, width or 0


def rows_per_block(
    vectors: DataFrame, n_rows: int, width: int, block_values: int
) -> int:
    """Return the row count that fits in ``block_values``, capped so each core gets a block."""
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(1, min(block_values // max(width, 64), math.ceil(n_rows / n_cores)))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors into a matrix with at least ``width`` columns, zero-padding shorter rows."""
    values = vectors.flatten().to_numpy()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=1))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def pair_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products of the given row pairs. Equal vectors give exactly equal results."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, _PAIR_VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_idx[batch], axis=0), right.take(right_idx[batch], axis=0)
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products


def assign_blocks(
    entries: DataFrame, queries: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each entry a ``block`` by id hash and replicate each query to every block.

    Hashing the id spreads duplicate vectors across blocks.
    """
    n_blocks = max(n_blocks, 1)
    return (
        entries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks))),
        queries.withColumn("block", expr(f"explode(sequence(0L, {n_blocks - 1}L))")),
    )


def search_blocks(
    entries: DataFrame,
    queries: DataFrame,
    make_searcher: Callable[
        [pa.RecordBatch], Callable[[pa.RecordBatch], pa.RecordBatch]
    ],
    schema: str,
) -> DataFrame:
    """Search the entries of each ``block``, streaming its queries in batches.

    ``make_searcher`` takes a block's entries and returns a function that runs a batch of queries.
    Entries sort first, so a task holds one block and one batch regardless of the query count.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        entry_batches = []
        searcher = None
        for batch in batches:
            block_ids, is_query = (
                np.asarray(batch[name]) for name in ("block", "is_query")
            )
            for run_start, run_end in runs(block_ids, is_query):
                if block_ids[run_start] != current_block:
                    current_block = block_ids[run_start]
                    entry_batches = []
                    searcher = None
                if not is_query[run_start]:
                    entry_batches.append(batch.slice(run_start, run_end - run_start))
                elif entry_batches:
                    searcher = searcher or make_searcher(
                        pa.concat_batches(entry_batches)
                    )
                    for start in range(run_start, run_end, _QUERIES_PER_BATCH):
                        yield searcher(
                            batch.slice(start, min(_QUERIES_PER_BATCH, run_end - start))
                        )

    combined = entries.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True)), allowMissingColumns=True
    )
    partitioned = combined.repartition("block").sortWithinPartitions(
        "block", "is_query"
    )
    return partitioned.mapInArrow(search_partition, schema)


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query with a 1-based ``rank``, breaking ties by smaller id."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", *hits.drop("query_id").columns)
