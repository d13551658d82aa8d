"""Suffix-array deduplication: remove substrings that occur earlier anywhere in the corpus.

1. Each text is parsed into phrases within its partition (:mod:`landloom.llm.prefix_free`).
2. The phrases are shuffled by trigger, as 64-bit fingerprints without text. A phrase whose context
   occurred earlier is a full duplicate, and one whose trigger has no other context contains only
   first occurrences. This stage resolves both highly repetitive and mostly unique text.
3. The remaining contexts are fetched once each and sharded by trigger. Each shard combines the
   suffix arrays of the dictionary and the parse to sort its windows. In each group of equal
   windows, all but the earliest are duplicates.

Tasks deduplicate map-side before both shuffles, so duplicates do not skew a key. A trigger with
very many distinct contexts is skewed (``is_crowded``), and its windows are sharded individually.

The rolling hash only selects triggers and shards. Context fingerprints use BLAKE2 with a secret
key generated for each run, so input cannot be crafted to cause collisions.
"""

from __future__ import annotations

import functools
import itertools
import secrets
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from landloom.llm import batches as flat
from landloom.llm.hashing import RollingHash, extend, mix64, strong_hashes
from landloom.llm.prefix_free import Phrases, Widths, sort_corpus_windows, parse
from landloom.llm.tables import deduplicate_by_id
from landloom.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    prefilter,
    materialize_and_clean_up,
    repartition_for_parsing,
)

# Triggers with more windows than this are treated as skewed, which bounds a task's sort size.
SKEW_THRESHOLD_WINDOWS = 500_000

_SHARD_WINDOWS = 100_000
_CONTEXT_CACHE_SIZE = 250_000

# A sample of documents is parsed up front to find a limited number of hot triggers to salt.
_SAMPLE_ONE_IN = 64
_MAX_SALTED_TRIGGERS = 100_000

_PHRASES_SCHEMA = (
    "doc_id long, start int, n_windows int, lead int, shard_key long, context {}"
)
_WINDOW_RUNS_SCHEMA = "doc_id long, start int, n_windows int"


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 100,
    skew_threshold: int = SKEW_THRESHOLD_WINDOWS,
) -> DataFrame:
    """Return ``doc_id, spans`` for each document that contains repeated text.

    A byte is repeated if it is part of a substring of ``min_bytes`` that also starts earlier, in a
    document with a smaller id or in the same document. Occurrences may overlap but never cross
    documents. Spans are the sorted maximal runs of such bytes, as ``start, end`` UTF-8 offsets.

    Null text is treated as empty, rows with a null id are dropped, duplicate ids resolve to the
    greatest text, and other columns are ignored. Very long texts are parsed in chunks. Empty input
    returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    widths = Widths(min_bytes, max(min_bytes // 3, 1))
    deduped_df = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    texts = repartition_for_parsing(deduped_df, documents).select(
        col("doc_id").cast("long"), _to_bytes("text").alias("text")
    )

    def build_spans() -> DataFrame:
        classified_df = materialize(
            _classify_phrases(texts, widths, skew_threshold), "phrases"
        )
        full_repeats = classified_df.filter("is_repeat").select(
            "doc_id", "start", "n_windows"
        )
        partial_repeats = _find_repeated_windows(
            classified_df.filter("NOT is_repeat"), texts, widths
        )
        return _merge_runs(full_repeats.union(partial_repeats), min_bytes)

    return materialize_and_clean_up(documents.sparkSession, build_spans, "repeats")


def remove_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``removed`` (spans from :func:`find_repeated_spans`) and ``kept`` (the remaining bytes).

    Returns one row per id. Existing columns with those names are replaced; others are preserved.
    """
    trimmed_df = _cut(documents, min_bytes, as_text=False)
    remaining_bytes = coalesce("rest", _to_bytes("row.text"))
    row = (
        col("row").withField("removed", col("spans")).withField("kept", remaining_bytes)
    )
    return trimmed_df.select(row.alias("row")).select("row.*")


def deduplicate_substrings(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return one document per id, with repeated substrings removed from ``text``.

    A character that partly overlaps a span is removed entirely. Documents that lose all their
    text are dropped, while those that were already empty or null are unchanged.
    """
    trimmed_df = _cut(documents, min_bytes, as_text=True).filter(
        "rest IS NULL OR length(rest) > 0"
    )
    text = coalesce(col("rest").cast("string"), "row.text")
    return trimmed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _to_bytes(text_column: str) -> Column:
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def _cut(documents: DataFrame, min_bytes: int, as_text: bool) -> DataFrame:
    """Return each ``row`` struct, its ``spans`` and remaining text ``rest`` (null if no spans)."""
    spans = find_repeated_spans(documents, min_bytes)
    spans = broadcast_if_small(spans, spans.select(explode("spans")).count())
    deduped_df = deduplicate_by_id(documents, "doc_id", "text").select(
        "doc_id", struct("*").alias("row")
    )
    has_spans = col("spans").isNotNull()
    span_array = coalesce("spans", array())
    remaining_bytes = _remove_spans(
        when(has_spans, _to_bytes("row.text")).otherwise(b""), span_array, as_text
    )
    joined_df = deduped_df.join(spans, "doc_id", "left")
    return joined_df.select(
        "row", span_array.alias("spans"), when(has_spans, remaining_bytes).alias("rest")
    )


def _remove_spans(text: Column, spans: Column, as_text: bool) -> Column:
    """Return the bytes outside ``spans``. With ``as_text``, also drop partial UTF-8 characters."""

    def remove_ranges(data: bytes, endpoints: list[int]) -> bytes:
        boundaries = [0, *endpoints, len(data)]
        parts = [
            data[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        ]
        if as_text:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        endpoints = np.column_stack(span_lists.flatten().flatten()).ravel().tolist()
        offsets = (
            2 * flat.sizes_to_offsets(span_lists.value_lengths().to_numpy())
        ).tolist()
        row_endpoints = (
            endpoints[first:stop] for first, stop in itertools.pairwise(offsets)
        )
        remaining_bytes = map(
            remove_ranges, (value.as_py() for value in texts), row_endpoints
        )
        return pa.array(remaining_bytes, pa.binary(), size=len(texts))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(remove_batch_spans, "binary").asNondeterministic()(text, spans)


def _parse_phrases(texts: DataFrame, widths: Widths) -> DataFrame:
    parser = functools.partial(_parse_texts, widths=widths, key=secrets.token_bytes(16))
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        parser, _PHRASES_SCHEMA.format("long")
    )


def _classify_phrases(
    texts: DataFrame, widths: Widths, skew_threshold: int
) -> DataFrame:
    """Return the phrases that are full duplicates and those whose windows must be sorted."""
    sample_df = texts.filter(xxhash64("doc_id") % _SAMPLE_ONE_IN == 0)
    hot_keys = (
        _parse_phrases(sample_df, widths)
        .groupBy("shard_key")
        .agg((F.sum("n_windows") * _SAMPLE_ONE_IN).alias("expected"))
        .filter(col("expected") > skew_threshold)
        .orderBy(desc("expected"), "shard_key")
        .limit(_MAX_SALTED_TRIGGERS)
    )
    phrases = _parse_phrases(texts, widths).join(
        broadcast(hot_keys), "shard_key", "left"
    )
    salted_df = phrases.withColumn("salt", expr("IF(expected IS NULL, NULL, context)"))

    window_spec = Window.partitionBy("shard_key", "salt").orderBy(
        "context", "doc_id", "start"
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = col("context")
    is_salted = col("salt").isNotNull()
    classified_df = salted_df.select(
        "doc_id",
        "start",
        "n_windows",
        "lead",
        (context.isNull() | context.eqNullSafe(lag(context).over(window_spec))).alias(
            "is_repeat"
        ),
        (
            is_salted
            | (F.min(context).over(full_frame) < F.max(context).over(full_frame))
        ).alias("has_rival"),
        (is_salted | (F.sum("n_windows").over(full_frame) > skew_threshold)).alias(
            "is_crowded"
        ),
    )
    return classified_df.filter("is_repeat OR has_rival").drop("has_rival")


def _find_repeated_windows(
    phrases: DataFrame, texts: DataFrame, widths: Widths
) -> DataFrame:
    """Return the runs of windows in ``phrases`` that duplicate an earlier window in ``phrases``."""
    phrase_array = sort_array(
        collect_list(struct("start", "n_windows", "lead", "is_crowded"))
    )
    candidates = phrases.groupBy("doc_id").agg(phrase_array.alias("phrases"))
    candidates, n_candidates = materialize_with_metric(candidates, "rivals", "count(*)")
    candidate_texts = prefilter(texts, candidates, n_candidates, "doc_id").join(
        candidates, "doc_id"
    )
    fetch = functools.partial(
        _fetch_contexts, widths=widths, key=secrets.token_bytes(16)
    )
    contexts = candidate_texts.sortWithinPartitions("doc_id").mapInArrow(
        fetch, _PHRASES_SCHEMA.format("binary")
    )
    shards = contexts.repartition("shard_key").sortWithinPartitions("shard_key")
    return shards.mapInArrow(
        functools.partial(_search_shards, widths=widths), _WINDOW_RUNS_SCHEMA
    )


def _merge_runs(runs: DataFrame, min_bytes: int) -> DataFrame:
    spans = runs.select(
        "doc_id", "start", expr(f"start + n_windows + {min_bytes - 1} AS end")
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    start, end = col("start"), col("end")
    boundaries = spans.select(
        "doc_id",
        when(lag(end, 1, -1).over(window_spec) < start, start).alias("start"),
        when(F.lead(start, 1, 2**31 - 1).over(window_spec) > end, end).alias("end"),
    )
    boundary_arrays = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    merged_df = boundaries.groupBy("doc_id").agg(*boundary_arrays)
    return merged_df.select("doc_id", arrays_zip("start", "end").alias("spans"))


class _SeenContextCache:
    """Per-task cache that flags known duplicate contexts. Texts must be processed in order."""

    def __init__(self) -> None:
        self._repeated = np.zeros(0, np.uint64)

    def before(self, contexts: np.ndarray) -> np.ndarray:
        distinct, first_idx, counts = np.unique(
            contexts, return_index=True, return_counts=True
        )
        insert_idx = self._repeated.searchsorted(distinct)
        is_miss = insert_idx == self._repeated.searchsorted(distinct, "right")
        if len(self._repeated) < _CONTEXT_CACHE_SIZE:
            to_cache = is_miss & (counts > 1)
            self._repeated = np.insert(
                self._repeated, insert_idx[to_cache], distinct[to_cache]
            )
        is_repeat = np.ones(len(contexts), bool)
        is_repeat[first_idx[is_miss]] = False
        return is_repeat


def _coalesce_window_runs(
    doc_id: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    """Merge adjacent window ranges. The input must be sorted."""
    offsets = flat.sizes_to_offsets(n_windows)
    first_idx = np.flatnonzero(flat.changes(doc_id, start - offsets[:-1]))
    sizes = np.diff(offsets[first_idx], append=offsets[-1]).astype(np.int32)
    columns = {
        "doc_id": doc_id[first_idx],
        "start": start[first_idx].astype(np.int32),
        "n_windows": sizes,
    }
    return pa.record_batch(columns)


def _build_phrase_batches(
    doc_id: np.ndarray,
    phrases: Phrases,
    shard_keys: np.ndarray,
    contexts: pa.Array,
    is_repeat: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield phrases to shuffle. Known repeats become runs with uniform keys and null contexts."""
    phrase_columns = {
        name: column.astype(np.int32) for name, column in phrases._asdict().items()
    }
    columns = {
        "doc_id": doc_id,
        **phrase_columns,
        "shard_key": shard_keys.view(np.int64),
        "context": contexts,
    }
    yield pa.record_batch(columns).filter(~is_repeat)
    runs = _coalesce_window_runs(
        doc_id[is_repeat], phrases.start[is_repeat], phrases.n_windows[is_repeat]
    )
    run_keys = extend(mix64(runs["doc_id"].to_numpy()), mix64(runs["start"].to_numpy()))
    extra_columns = (
        pa.nulls(len(runs), "int32"),
        run_keys.view(np.int64),
        pa.nulls(len(runs), contexts.type),
    )
    yield pa.record_batch([*runs.columns, *extra_columns], list(columns))


def _fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, key: bytes
) -> np.ndarray:
    text = data.tobytes()
    ranges = zip(starts.tolist(), ends.tolist())
    return strong_hashes((text[start:end] for start, end in ranges), key)


def _parse_texts(
    batches: Iterable[pa.RecordBatch], widths: Widths, key: bytes
) -> Iterator[pa.RecordBatch]:
    seen = _SeenContextCache()
    stride = 2 * flat.SLICE_BYTES
    for batch in flat.slice_batches(batches):
        data, offsets = flat.flatten_bytes(batch["text"])
        for chunk_start in range(0, len(data) - widths.window + 1, stride):
            chunk = data[chunk_start : chunk_start + stride + widths.window - 1]
            hashes = RollingHash(chunk)
            chunk_offsets = (offsets - chunk_start).clip(0, len(chunk))
            start, n_windows, lead = parse(
                hashes.of_windows(widths.trigger), chunk_offsets, widths
            )
            triggers = hashes.of_ranges(start + lead, start + lead + widths.trigger)
            contexts = _fingerprints(
                chunk, start, start + n_windows + widths.window - 1, key
            )
            row_idx = offsets.searchsorted(start + chunk_start, "right") - 1
            yield from _build_phrase_batches(
                batch["doc_id"].to_numpy()[row_idx],
                Phrases(start + chunk_start - offsets[row_idx], n_windows, lead),
                triggers,
                pa.array(contexts.view(np.int64)),
                seen.before(contexts),
            )


def _fetch_contexts(
    batches: Iterable[pa.RecordBatch], widths: Widths, key: bytes
) -> Iterator[pa.RecordBatch]:
    seen = _SeenContextCache()
    for batch in flat.slice_batches(batches):
        data, offsets = flat.flatten_bytes(batch["text"])
        columns = [
            np.asarray(column) for column in batch["phrases"].flatten().flatten()
        ]
        columns.append(flat.segment_ids(batch["phrases"].value_lengths().to_numpy()))
        for first, stop in flat.runs(
            flat.sizes_to_offsets(columns[1])[:-1] // (_SHARD_WINDOWS // 8)
        ):
            start, n_windows, lead, is_skewed, row_idx = (
                column[first:stop] for column in columns
            )
            n_splits = np.where(is_skewed, n_windows, 1)
            phrase_idx = flat.segment_ids(n_splits)
            shift = flat.concat_ranges(0, n_splits)
            phrases = Phrases(
                start[phrase_idx] + shift,
                (n_windows // n_splits)[phrase_idx],
                lead[phrase_idx] - shift,
            )
            sizes = phrases.n_windows + widths.window - 1
            context_bytes = data[
                flat.concat_ranges(offsets[row_idx[phrase_idx]] + phrases.start, sizes)
            ]
            hashes = RollingHash(context_bytes)
            context_offsets = flat.sizes_to_offsets(sizes)
            contexts = _fingerprints(
                context_bytes, context_offsets[:-1], context_offsets[1:], key
            )
            trigger_starts = context_offsets[:-1] + phrases.lead
            triggers = hashes.of_ranges(trigger_starts, trigger_starts + widths.trigger)
            yield from _build_phrase_batches(
                batch["doc_id"].to_numpy()[row_idx[phrase_idx]],
                phrases,
                np.where(is_skewed[phrase_idx], contexts, triggers),
                flat.binary_array(context_bytes, context_offsets),
                seen.before(contexts),
            )


def _search_shards(
    batches: Iterable[pa.RecordBatch], widths: Widths
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated windows of phrases sorted by key, never splitting a key across shards."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["context"].is_null()).select(
            ["doc_id", "start", "n_windows"]
        )
        rows = pa.concat_batches([*buffered, batch.filter(batch["context"].is_valid())])
        keys = rows["shard_key"].to_numpy()
        key_offsets = flat.sizes_to_offsets(rows["n_windows"].to_numpy())[
            keys.searchsorted(keys)
        ]
        shards = [
            rows[first:stop] for first, stop in flat.runs(key_offsets // _SHARD_WINDOWS)
        ]
        buffered = shards[-1:]
        yield from (_find_repeats_in_shard(shard, widths) for shard in shards[:-1])
    yield from (_find_repeats_in_shard(shard, widths) for shard in buffered)


def _find_repeats_in_shard(shard: pa.RecordBatch, widths: Widths) -> pa.RecordBatch:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_id, start, n_windows, lead = (column.to_numpy() for column in shard.columns[:4])
    order, is_group_start = sort_corpus_windows(shard["context"], lead, widths)
    is_repeat = np.ones(len(order), bool)
    is_repeat[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    starts = flat.concat_ranges(start, n_windows)[is_repeat]
    return _coalesce_window_runs(
        doc_id.repeat(n_windows)[is_repeat], starts, np.ones_like(starts)
    )
