"""MinHash signatures and LSH bands, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum
hash. An empty bin copies the value of the first non-empty bin in its probe sequence, which is
specific to the bin and shared by all texts. See Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from landloom.llm.batches import sizes_to_offsets, changes, list_array, slice_batches
from landloom.llm.hashing import extend, mix64, shingle_sets

_MAX_ROWS_PER_BAND = 16

# Use the longest band for which a pair at the threshold collides with at least this probability.
_BAND_AGREEMENT = 0.2


class Banding(NamedTuple):
    n_bands: int
    n_rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> Banding:
        """Choose a banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        valid_sizes = (
            n
            for n in range(_MAX_ROWS_PER_BAND, 0, -1)
            if threshold**n >= _BAND_AGREEMENT
        )
        n_rows = next(valid_sizes, 1)
        band_miss_rate = max(1 - threshold**n_rows, miss_rate)
        return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_rate)), n_rows)


def compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``digest`` (text hash) and ``buckets`` (LSH band keys)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = probe_orders(banding.n_bands * banding.n_rows)
        for batch in slice_batches(batches):
            hashes, row_ids = shingle_sets(batch["text"], shingle_words)
            shingle_counts = np.bincount(row_ids, minlength=len(batch))
            bands = signatures(hashes, row_ids, len(batch), probes).reshape(
                -1, banding.n_rows
            )
            buckets = mix64(np.tile(np.arange(banding.n_bands), len(batch)))
            for column in bands.T:
                buckets = extend(buckets, column)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_counts,
                    "digest": [
                        hashlib.sha256(text.as_buffer()).digest()
                        for text in batch["text"]
                    ],
                    "buckets": list_array(
                        buckets.view(np.int64),
                        np.arange(len(batch) + 1) * banding.n_bands,
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(hash_batches, schema)


def explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per distinct shingle, with its hash in ``shingle``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, row_ids = shingle_sets(batch["text"], shingle_words)
            exploded = batch.drop_columns("text").take(row_ids)
            yield exploded.append_column("shingle", pa.array(hashes.view(np.int64)))

    return texts.mapInArrow(
        explode_batches, f"{texts.drop('text').schema.toDDL()}, shingle long"
    )


def parity_bitmaps(
    texts: DataFrame, shingle_words: int, bits_per_shingle: int
) -> DataFrame:
    """Replace ``text`` with a ``bitmap`` of 2 ** n 64-bit words, toggling one bit per shingle."""

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, row_ids = shingle_sets(batch["text"], shingle_words)
            n_bits = np.bincount(row_ids, minlength=len(batch)) * bits_per_shingle
            n_words = 2 ** np.frexp(n_bits // 64)[1].astype(np.int64)
            offsets, (word, bit) = sizes_to_offsets(n_words), np.divmod(
                hashes.view(np.int64), 64
            )
            words = np.zeros(offsets[-1], np.int64)
            np.bitwise_xor.at(
                words, offsets[row_ids] + word % n_words[row_ids], 1 << bit
            )
            yield batch.drop_columns("text").append_column(
                "bitmap", list_array(words, offsets)
            )

    return texts.mapInArrow(
        build_bitmaps, f"{texts.drop('text').schema.toDDL()}, bitmap array<long>"
    )


def symmetric_difference_lower_bound(left: str, right: str) -> Column:
    """Return a lower bound on two shingle sets' symmetric difference from their parity bitmaps.

    If one bitmap is twice as long as the other, its halves are XORed together first. For larger
    length ratios the bound is 0.
    """
    n_words = f"least(size({left}), size({right}))"
    xor_sql = " ^ ".join(
        f"{col}[i] ^ nvl(get({col}, i + {n_words}), 0)" for col in (left, right)
    )
    n_bits = (
        f"aggregate(sequence(0, {n_words} - 1), 0, (n, i) -> n + bit_count({xor_sql}))"
    )
    return expr(f"IF(size({left}) + size({right}) > 3 * {n_words}, 0, {n_bits})")


def probe_orders(n_bins: int) -> np.ndarray:
    """Return each bin's probe sequence: all bins, sorted by a hash of the pair of bin indices."""
    return mix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins).argsort(axis=1)


def signatures(
    hashes: np.ndarray, row_ids: np.ndarray, n_sets: int, probes: np.ndarray
) -> np.ndarray:
    """Return one MinHash signature per set from :func:`shingle_sets`; empty sets get all zeros."""
    n_bins = len(probes)
    bins = ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(
        np.intp
    )
    cells = row_ids * n_bins + bins
    is_min = changes(cells)
    values = np.zeros(n_sets * n_bins, np.uint64)
    is_filled = np.zeros(n_sets * n_bins, bool)
    values[cells[is_min]], is_filled[cells] = hashes[is_min], True

    has_shingles = np.bincount(row_ids, minlength=n_sets) > 0
    empty_cells = np.flatnonzero(~is_filled & has_shingles.repeat(n_bins))
    n_probed = 0
    while len(empty_cells):
        bin_ids = empty_cells % n_bins
        candidates = (
            probes[bin_ids, n_probed : 2 * n_probed + 2]
            + (empty_cells - bin_ids)[:, None]
        )
        source_cells = candidates[
            np.arange(len(empty_cells)), is_filled[candidates].argmax(axis=1)
        ]
        values[empty_cells] = values[source_cells]
        empty_cells = empty_cells[~is_filled[source_cells]]
        n_probed = 2 * n_probed + 2
    return values.reshape(n_sets, n_bins)
