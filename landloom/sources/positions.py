"""Late materialization: fetch selected rows of a wide table by their position in its files.

A job first selects rows from a narrow projection that carries each row's position, ``place``.
The positions of 64 consecutive rows fit in one bitmap word, and a scan needs only the words for the
files it reads. The filter therefore stays exact however many rows are selected: if the bitmap is
too large for one broadcast, the files are read in batches, each with its own slice of the bitmap.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, struct, xxhash64

from landloom import runtime
from landloom.functions.arrays import is_in_sql
from landloom.model import union_all
from landloom.runtime import broadcast_if_small, materialize

# Files are hashed into this many buckets; each batch reads a list of buckets.
_N_BUCKETS = 1 << 14


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add ``place``, a struct of the row's file path hash and its row index in that file.

    Input that is not read directly from Parquet is materialized as Parquet first. The files must
    not change until :func:`rows_at` has read them again.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_hash = xxhash64(metadata["file_path"])
        row_index = metadata["row_index"]
        return df.withColumn(
            "place", struct(file_hash.alias("file"), row_index.alias("row"))
        )
    except AnalysisException:
        return with_row_positions(materialize(df, "placed"))


def compute_fingerprints(df: DataFrame) -> DataFrame:
    """Return distinct hashes for change detection, from file metadata if available, else rows."""
    try:
        metadata = df.metadataColumn("_metadata")
        file_cols = [
            metadata[f"file_{field}"] for field in ("path", "size", "modification_time")
        ]
        return df.groupBy(file_cols).count().select(xxhash64("*"))
    except AnalysisException:
        return df.select(xxhash64("*")).distinct()


def rows_at(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_row_positions` to rows whose ``place`` is in ``positions``.

    Each matching row is returned once. No file is read twice, files in buckets with no selected
    rows are not opened, and the wide rows are not shuffled.
    """
    bitmap = positions.groupBy(
        expr("place.file AS chosen_file"), _word().alias("chosen_word")
    )
    bitmap = materialize(
        bitmap.agg(bit_or(_row_bitmask()).alias("chosen_bits")), "bitmap"
    )
    words_per_bucket = dict(
        bitmap.groupBy(expr(_bucket_sql("chosen_file"))).count().collect()
    )

    def read_buckets(buckets: list[int]) -> DataFrame:
        batch_bitmap = bitmap.filter(is_in_sql(_bucket_sql("chosen_file"), buckets))
        batch_bitmap = broadcast_if_small(
            batch_bitmap, sum(words_per_bucket[bucket] for bucket in buckets)
        )
        in_word = expr("place.file = chosen_file") & (_word() == col("chosen_word"))
        is_selected = in_word & (_row_bitmask().bitwiseAND(col("chosen_bits")) != 0)
        return df.filter(is_in_sql(_bucket_sql("place.file"), buckets)).join(
            batch_bitmap, is_selected, "left_semi"
        )

    batches = list(_batch_buckets_for_broadcast(words_per_bucket))
    if len(batches) == 1:
        return read_buckets(batches[0])
    return union_all(materialize(read_buckets(buckets), "wave") for buckets in batches)


def _bucket_sql(file_hash_col: str) -> str:
    return f"pmod({file_hash_col}, {_N_BUCKETS})"


def _word() -> Column:
    return expr("place.row DIV 64")


def _row_bitmask() -> Column:
    return expr("shiftleft(1L, int(place.row % 64))")


def _batch_buckets_for_broadcast(
    words_per_bucket: Mapping[int, int],
) -> Iterator[list[int]]:
    """Group buckets into batches whose bitmap words fit one broadcast; yields at least one batch."""
    batch, n_words = [], 0
    for bucket, n_bucket_words in sorted(words_per_bucket.items()):
        if batch and n_words + n_bucket_words > runtime.MAX_BROADCAST_ROWS:
            yield batch
            batch, n_words = [], 0
        batch.append(bucket)
        n_words += n_bucket_words
    yield batch
