"""Count document tokens and attribute them to fields or sections by character offset.

Encoding each part separately would produce different tokens than the model sees. Each document is
therefore tokenized as a whole (``tokenizing`` assembles the result from per-word tokens), and the
token spans are interval-joined to the part spans. Both are sorted by offset, so the join is a
binary search within the task and no tokens are shuffled. Long texts are not truncated, and empty
input produces no rows.

A token that overlaps multiple parts is assigned to one of them according to ``rule``:

``most``
    the part with the largest character overlap, with ties going to the earlier part
``first``, ``last``
    the first or last overlapping part

All functions return one row per input row: ``doc_id``; ``n_tokens``; ``n_outside``, the number of
tokens that overlap no part; and ``parts``, an array of ``name, start, end, n_tokens, n_crossing``,
where ``n_crossing`` counts the boundary-crossing tokens assigned to the part. The per-part token
counts and ``n_outside`` sum to ``n_tokens``. Offsets are zero-based character positions with
exclusive ends. Null text is treated as empty, null and duplicate ids are passed through, and other
columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from landloom.llm.batches import (
    sizes_to_offsets,
    changes,
    list_array,
    segment_ids,
    concat_ranges,
)
from landloom.llm.tables import select_ids_and_texts
from landloom.llm.tokenizing import EncodedBatch, make_batch_encoder

ATTRIBUTION_RULES = ("most", "first", "last")

_SCHEMA = """doc_id long, n_tokens long, n_outside long,
    parts array<struct<name string, start long, end long, n_tokens long, n_crossing long>>"""


class _Parts(NamedTuple):
    """Flattened part spans for a batch, sorted by start offset within each row."""

    per_row: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def count_tokens_by_section(
    documents: DataFrame,
    tokenizer_path: str,
    section_end: str = r"\n\s*",
    rule: str = "most",
) -> DataFrame:
    """Count tokens per section, splitting after each ``section_end`` match and numbering from 0."""
    pattern = re.compile(section_end)

    def split_sections(batch: pa.RecordBatch) -> _Parts:
        ends = [
            sorted(
                {len(text), *(match.end() for match in pattern.finditer(text))} - {0}
            )
            for text in batch["text"].to_pylist()
        ]
        parts_per_row = np.array([len(row_ends) for row_ends in ends], np.int64)
        section_ids = concat_ranges(0, parts_per_row)
        flat_ends = np.fromiter(itertools.chain.from_iterable(ends), np.int64)
        starts = np.where(section_ids > 0, np.roll(flat_ends, 1), 0)
        return _Parts(
            parts_per_row, pa.array(section_ids).cast(pa.string()), starts, flat_ends
        )

    return _count_tokens(
        select_ids_and_texts(documents), split_sections, tokenizer_path, rule
    )


def count_tokens_by_field(
    records: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "most",
) -> DataFrame:
    """Count tokens per field after concatenating with ``separator``, treating nulls as empty."""
    texts = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    spans, start = [], lit(0)
    for field, text in zip(fields, texts):
        end = start + length(text)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    documents = records.select(
        "doc_id",
        concat_ws(separator, *texts).alias("text"),
        array(*spans).alias("spans"),
    )
    return count_tokens_by_span(documents, "spans", tokenizer_path, rule)


def count_tokens_by_span(
    documents: DataFrame, spans: Column | str, tokenizer_path: str, rule: str = "most"
) -> DataFrame:
    """Count tokens for each of ``spans``, an array of ``name, start, end`` structs in any order.

    Spans are clipped to the text, and overlapping characters go to the span that starts first.
    Spans with a null start or end are dropped, and a null array is treated as empty.
    """

    def to_sortable_span(span: Column) -> Column:
        bounds = (span[field].cast("long").alias(field) for field in ("start", "end"))
        return struct(*bounds, span["name"].cast("string").alias("name"))

    def extract_spans(batch: pa.RecordBatch) -> _Parts:
        starts, ends, names = batch["spans"].flatten().flatten()
        parts_per_row = batch["spans"].value_lengths().fill_null(0).to_numpy()
        return _Parts(
            parts_per_row, names.cast(pa.string()), starts.to_numpy(), ends.to_numpy()
        )

    valid_spans = F.filter(
        spans, lambda span: span["start"].isNotNull() & span["end"].isNotNull()
    )
    df = select_ids_and_texts(
        documents, sort_array(transform(valid_spans, to_sortable_span)).alias("spans")
    )
    return _count_tokens(df, extract_spans, tokenizer_path, rule)


def _count_tokens(
    df: DataFrame,
    get_parts: Callable[[pa.RecordBatch], _Parts],
    tokenizer_path: str,
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    encode = make_batch_encoder(df.sparkSession, tokenizer_path, with_spans=True)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in encode(batches):
            yield _attribute_tokens(encoded, get_parts(encoded.rows), rule)

    return df.mapInArrow(count_partition_tokens, _SCHEMA)


def _attribute_tokens(
    encoded: EncodedBatch, parts: _Parts, rule: str
) -> pa.RecordBatch:
    # Use offsets into the concatenated texts so that one sorted list of parts covers all rows.
    n_chars = pc.utf8_length(encoded.rows["text"]).to_numpy()
    text_offsets = sizes_to_offsets(n_chars)
    row_ids = segment_ids(parts.per_row)
    starts = parts.starts.clip(0, n_chars[row_ids])
    ends = np.maximum.accumulate(
        parts.ends.clip(starts, n_chars[row_ids]) + text_offsets[row_ids]
    )
    starts = np.maximum(starts + text_offsets[row_ids], np.append(0, ends)[:-1])
    n_tokens = np.diff(encoded.bounds)
    shift = np.repeat(text_offsets[:-1], n_tokens)

    nonempty = np.flatnonzero(starts < ends)
    token_starts = encoded.spans[:, 0] + shift
    token_ends = encoded.spans[:, 1] + shift
    assignments, n_overlaps = _match_tokens_to_parts(
        token_starts, token_ends, starts[nonempty], ends[nonempty], rule
    )
    count_by_part = functools.partial(np.bincount, minlength=len(starts))
    tokens_per_part = count_by_part(nonempty[assignments[n_overlaps > 0]])
    part_stats = pa.record_batch(
        {
            "name": parts.names,
            "start": starts - text_offsets[row_ids],
            "end": ends - text_offsets[row_ids],
            "n_tokens": tokens_per_part,
            "n_crossing": count_by_part(nonempty[assignments[n_overlaps > 1]]),
        }
    )
    part_bounds = sizes_to_offsets(parts.per_row)
    return pa.record_batch(
        {
            "doc_id": encoded.rows["doc_id"],
            "n_tokens": n_tokens,
            "n_outside": n_tokens
            - np.diff(sizes_to_offsets(tokens_per_part)[part_bounds]),
            "parts": list_array(part_stats.to_struct_array(), part_bounds),
        }
    )


def _match_tokens_to_parts(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    part_starts: np.ndarray,
    part_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned part index and the number of parts it overlaps."""
    assignments = np.searchsorted(part_ends, token_starts, side="right")
    n_overlaps = np.searchsorted(part_starts, token_ends) - assignments
    if rule == "last":
        return assignments + n_overlaps - 1, n_overlaps
    if rule == "most":
        crossing = np.flatnonzero(n_overlaps > 1)
        token_idx = np.repeat(crossing, n_overlaps[crossing])
        part_idx = concat_ranges(assignments[crossing], n_overlaps[crossing])
        overlap_starts = np.maximum(part_starts[part_idx], token_starts[token_idx])
        overlaps = (
            np.minimum(part_ends[part_idx], token_ends[token_idx]) - overlap_starts
        )
        assignments[crossing] = part_idx[
            np.lexsort((-overlaps, token_idx))[changes(token_idx)]
        ]
    return assignments, n_overlaps
