"""Best-fit packing of documents into token sequences of a fixed capacity.

Items of equal length are interchangeable, so the packing is planned on the length histogram.
The histogram and the plan are bounded by the capacity regardless of corpus size, and the result
is the same as packing the items one by one. Each item is then joined to the plan on its length
and its rank among the items of that length.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from landloom.llm.batches import binary_array, segment_ids, concat_ranges
from landloom.llm.tables import select_ids_and_texts
from landloom.llm.tokenizing import make_batch_encoder
from landloom.runtime import broadcast_if_small, materialize

# Minimum number of salts, and approximate maximum items per salt, when ranking within a length.
_MIN_SALTS = 64
_ITEMS_PER_SALT = 20_000


class PlacementRun(NamedTuple):
    """A rank range of items of one ``length``, placed ``per_sequence`` each in consecutive bins."""

    length: int
    first_rank: int
    n_items: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the tokens into chunks.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split, into full chunks and a remainder. A null or empty text yields one chunk containing
    ``end_id``. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    encode = make_batch_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encode(batches):
            batch, token_ids, offsets, _ = encoded.ended_by(end_id)
            n_chunks = -(-np.diff(offsets) // capacity)
            row_idx = segment_ids(n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            chunk_offsets = np.append(
                offsets[row_idx] + chunk_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": binary_array(token_ids, chunk_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_ids_and_texts(documents).mapInArrow(chunk_batches, schema)


def pack(
    items: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled from offset 0 without gaps. ``keys`` break ties between
    rows of equal length, so reruns are deterministic. Duplicate rows are each placed, in different
    sequences when enough sequences have the same layout. Rows whose length is null or outside 1 to
    ``capacity`` get nulls. Existing columns with those two names are replaced; all others are kept.
    """
    spark = items.sparkSession
    items = materialize(items, "items")
    valid_items = items.filter(col("length").between(1, capacity))
    histogram = dict(valid_items.groupBy("length").count().collect())
    runs = np.array(plan_sequences(histogram, capacity), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    plan = spark.createDataFrame(
        pa.table(list(runs.T), ["run_length", *PlacementRun._fields[1:]])
    )

    n_salts = max(
        _MIN_SALTS, math.ceil(max(histogram.values(), default=0) / _ITEMS_PER_SALT)
    )
    placements = _rank_within_length(items, keys, n_salts).join(
        broadcast_if_small(plan, len(runs)),
        expr(
            "length = run_length AND rank >= first_rank AND rank < first_rank + n_items"
        ),
        "left",
    )
    # Duplicates have adjacent ranks, so assign a run round-robin to spread them across sequences.
    n_sequences = "(n_items DIV per_sequence)"
    sequence_id = expr(f"first_sequence + (rank - first_rank) % {n_sequences}")
    offset = expr(f"first_offset + (rank - first_rank) DIV {n_sequences} * run_length")
    item = col("item").withField("sequence_id", sequence_id).withField("offset", offset)
    return placements.select(item.alias("item")).select("item.*")


def _rank_within_length(
    items: DataFrame, keys: Sequence[str], n_salts: int
) -> DataFrame:
    """Rank items from 0 per length, offsetting each salted group by the sizes of earlier groups."""
    salted = items.select(
        struct("*").alias("item"),
        coalesce("length", lit(0)).alias("length"),
        pmod(xxhash64(*keys), lit(n_salts)).alias("salt"),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        *(col("item")[key] for key in keys)
    )
    rank = col("before") + row_number().over(salt_window) - 1
    return salted.join(group_offsets, ["length", "salt"]).select(
        "item", "length", rank.alias("rank")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks into one ``sequence_id, ids, doc_ids, offsets`` row."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan the bin packing of ``histogram[length]`` items of each length.

    At most two items above a third of the capacity fit in a bin, so they are paired greedily: the
    longest remaining item with the longest that still fits. The rest use best-fit decreasing:
    longest first, each into the smallest gap that holds it, or else into a new bin.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_fitting = bisect.bisect_right(large_lengths, capacity - longest)
        if n_fitting == len(large_lengths) and plan.left[longest] == 1:
            n_fitting -= 1
        pair = [longest, large_lengths[n_fitting - 1]] if n_fitting else [longest]
        bins = plan.new_bins(
            min(plan.left[length] // pair.count(length) for length in pair)
        )
        for length in pair:
            bins = plan.put(bins, length, 1)
        plan.keep(bins)
        for length in set(pair):
            if not plan.left[length]:
                del large_lengths[bisect.bisect_left(large_lengths, length)]

    for length in sorted(histogram, reverse=True):
        while remaining := plan.left[length]:
            bins = plan.tightest_bins(length) or plan.new_bins(
                -(-remaining // (capacity // length))
            )
            per_bin = min(bins.gap // length, remaining)
            n_filled = min(bins.n_bins, remaining // per_bin)
            plan.keep(plan.put(bins._replace(n_bins=n_filled), length, per_bin))
            plan.keep(
                _BinGroup(bins.gap, bins.first + n_filled, bins.n_bins - n_filled)
            )
    return plan.runs


class _BinGroup(NamedTuple):
    """Consecutive bins with the same layout and remaining capacity (``gap``)."""

    gap: int
    first: int
    n_bins: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.left = dict(histogram)
        self.runs: list[PlacementRun] = []
        self._histogram = histogram
        self._capacity = capacity
        self._open: list[_BinGroup] = []
        self._n_bins = 0

    def new_bins(self, count: int) -> _BinGroup:
        self._n_bins += count
        return _BinGroup(self._capacity, self._n_bins - count, count)

    def tightest_bins(self, length: int) -> _BinGroup | None:
        idx = bisect.bisect_left(self._open, (length,))
        return self._open.pop(idx) if idx < len(self._open) else None

    def keep(self, bins: _BinGroup) -> None:
        if bins.gap and bins.n_bins:
            bisect.insort(self._open, bins)

    def put(self, bins: _BinGroup, length: int, per_bin: int) -> _BinGroup:
        rank = self._histogram[length] - self.left[length]
        n_items = bins.n_bins * per_bin
        self.runs.append(
            PlacementRun(
                length, rank, n_items, bins.first, per_bin, self._capacity - bins.gap
            )
        )
        self.left[length] -= n_items
        return bins._replace(gap=bins.gap - per_bin * length)
