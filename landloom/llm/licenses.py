"""License detection using winnowing to find candidates and banded alignment to score them.

Texts are compared as word sequences, ignoring case, punctuation and line breaks. For each sliding
window of a template's shingles, the smallest hash is stored in an inverted index (Schleimer et
al., "Winnowing", 2003). Every document shingle is looked up in that index, so any shared sequence
of ``shingle_words + window - 1`` words is found, as is a complete copy of a shorter template. Each
hit identifies a diagonal along which the template is aligned with the document within a band.

Licenses can differ by a single word, so templates mark the license name and version in {braces}.
These required phrases must appear verbatim and contiguously within the alignment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from landloom.llm.batches import sizes_to_offsets, runs, slice_batches
from landloom.llm.hashing import (
    split_on_whitespace_and_punctuation,
    iter_text_chunks,
    shingles,
)
from landloom.llm.license_notices import NOTICES
from landloom.llm.tables import select_ids_and_texts

# Limit on the total word count of all templates, since the index is shipped to every task.
MAX_TEMPLATE_WORDS = 5_000_000

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Skip winnowing up to this many shingles, as one edit could destroy a template's few fingerprints.
_SHORT_TEMPLATE_SHINGLES = 16

_FILTER_BITS = 22
_WORDS_PER_BATCH = 1 << 18
_MATCHES_SCHEMA = """array<struct<
    license string, template int, coverage double, purity double, start long, end long>>"""


class Alignment(NamedTuple):
    """A local alignment matching ``n_matched`` template words to document words ``first:stop``."""

    score: int
    n_matched: int
    first: int
    stop: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_coverage: float = 0.85,
    shingle_words: int = 3,
    window: int = 4,
    band: int = 24,
) -> DataFrame:
    """Scan documents for license notices and return ``doc_id, licenses, matches`` for each row.

    ``templates`` contains (license name, template text) pairs. Each match has the ``license``, the
    ``template`` index, the ``coverage`` (fraction of template words matched), the ``purity``
    (fraction of document words matched within the aligned span), and zero-based ``start`` and
    exclusive ``end`` character offsets. ``licenses`` contains the sorted distinct license names.

    Words outside braces may be substituted, inserted or deleted as long as the alignment drifts
    by at most ``band`` words. When matches overlap, the highest-scoring one is kept, with ties
    going to the earlier template.

    Null or empty texts produce empty arrays, and very long texts are processed in chunks. Null and
    duplicate ids pass through, other columns are ignored, and empty input produces no rows.
    """
    index = TemplateIndex([text for _, text in templates], shingle_words, window)
    names = [name for name, _ in templates]
    match_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matches = [[] for _ in range(len(batch))]
            for row, template_id, *details in index.matches(
                batch["text"], min_coverage, band
            ):
                matches[row].append((names[template_id], template_id, *details))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(matches, match_type)], columns
            )

    columns = ["doc_id", "matches"]
    scanned = select_ids_and_texts(documents).mapInArrow(
        scan_batches, f"doc_id long, matches {_MATCHES_SCHEMA}"
    )
    licenses_expr = "sort_array(array_distinct(matches.license)) AS licenses"
    return scanned.selectExpr("doc_id", licenses_expr, "matches")


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, rightmost on ties."""
    window = min(window, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment using banded Smith-Waterman.

    Template word i stays within ``band`` of document word i + ``diagonal``. Cell (i, k) of the
    score matrix ends after i template words and i + k + ``shift`` document words.
    """
    width, shift = 2 * band + 1, diagonal - band
    indices = np.add.outer(np.arange(len(template)), np.arange(width)) + shift
    is_equal = words.take(indices, mode="clip") == template[:, None]
    match_scores = np.where(
        is_equal & (indices >= 0) & (indices < len(words)), _MATCH, _MISMATCH
    )
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_scores = np.arange(width) * _GAP
    for i, match_row in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[i, :-1] + match_row, scores[i, 1:] + _GAP), 0
        )
        scores[i + 1, :-1] = np.maximum.accumulate(best - gap_scores) + gap_scores

    i, k = divmod(int(scores.argmax()), width + 1)
    score = int(scores[i, k])
    stop = i + k + shift
    n_matched = 0
    while scores[i, k] > 0:
        if scores[i, k] == scores[i - 1, k] + match_scores[i - 1, k]:
            i, n_matched = i - 1, n_matched + int(match_scores[i - 1, k] == _MATCH)
        elif scores[i, k] == scores[i - 1, k + 1] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return Alignment(score, n_matched, i + k + shift, stop)


class _TokenizedTexts(NamedTuple):
    """Concatenated word hashes of a batch of texts, with character spans and per-text offsets."""

    words: np.ndarray
    spans: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> _TokenizedTexts:
        hashes = [np.zeros(0, np.uint64)]
        spans = [np.zeros((0, 2), np.int32)]
        n_words, n_characters = np.zeros((2, len(texts)), np.int64)
        for first_row, chunk in iter_text_chunks(texts):
            words = split_on_whitespace_and_punctuation(chunk, keep_decimals=True)
            rows = slice(first_row, first_row + len(chunk))
            continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
            word_spans, offsets = (
                np.column_stack([words.starts, words.ends]),
                words.text_bounds,
            )
            word_spans, offsets = (
                pos - continuation_bytes.searchsorted(pos)
                for pos in (word_spans, offsets)
            )
            text_starts = offsets[:-1] - n_characters[rows]
            hashes.append(words.hashes())
            spans.append((word_spans - text_starts[words.row, None]).astype(np.int32))
            n_words[rows] += words.per_row
            n_characters[rows] += np.diff(offsets) - 1
        return cls(
            np.concatenate(hashes), np.concatenate(spans), sizes_to_offsets(n_words)
        )


def hash_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the word hashes of each text, using the license scan's tokenization."""
    words, _, offsets = _TokenizedTexts.read(pa.array(texts, pa.string()).fill_null(""))
    return np.split(words, offsets)[1:-1]


class TemplateIndex:
    """Tokenized templates and an inverted index from fingerprint to (template, position) pairs."""

    def __init__(self, texts: Sequence[str], shingle_words: int, window: int) -> None:
        self._shingle_words = shingle_words
        self._templates = hash_words(texts)
        if sum(map(len, self._templates)) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")
        if any(len(template) < shingle_words for template in self._templates):
            raise ValueError(f"every template needs at least {shingle_words} words")
        self._fixed = [hash_words(re.findall(r"\{([^{}]*)\}", text)) for text in texts]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            _, hashes = shingles(
                template, np.zeros(len(template), np.intp), shingle_words
            )
            for pos in winnow(
                hashes, window if len(hashes) > _SHORT_TEMPLATE_SHINGLES else 1
            ).tolist():
                self._postings[int(hashes[pos])].append((template_id, pos))
        self._may_hold: np.ndarray | None = None

    def matches(
        self, texts: pa.Array, min_coverage: float, band: int
    ) -> Iterator[tuple[int, int, float, float, int, int]]:
        """Yield each match's row, template index, coverage, purity and character span, in order."""
        words, spans, offsets = _TokenizedTexts.read(texts)
        positions, fingerprints = self._hits(words)
        rows = offsets.searchsorted(positions, "right") - 1
        is_within_doc = positions + self._shingle_words <= offsets[rows + 1]
        rows = rows[is_within_doc]
        positions = positions[is_within_doc]
        fingerprints = fingerprints[is_within_doc]
        for first, stop in runs(rows):
            doc_slice = slice(*offsets[rows[first] : rows[first] + 2])
            hits = zip(
                (positions[first:stop] - doc_slice.start).tolist(),
                fingerprints[first:stop],
            )
            alignments = self._align_hits(hits, words[doc_slice], min_coverage, band)
            for template_id, (_, n_matched, start, end) in _select_non_overlapping(
                alignments
            ):
                ratios = n_matched / len(self._templates[template_id]), n_matched / (
                    end - start
                )
                yield rows[first], template_id, *ratios, spans[doc_slice][
                    start, 0
                ], spans[doc_slice][end - 1, 1]

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each shingle that passes the fingerprint filter."""
        positions = [np.zeros(0, np.intp)]
        hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            chunk = words[start : start + _WORDS_PER_BATCH + self._shingle_words - 1]
            chunk_positions, chunk_hashes = shingles(
                chunk, np.zeros(len(chunk), bool), self._shingle_words
            )
            is_hit = self._filter()[chunk_hashes >> np.uint64(64 - _FILTER_BITS)]
            positions.append(chunk_positions[is_hit] + start)
            hashes.append(chunk_hashes[is_hit])
        return np.concatenate(positions), np.concatenate(hashes)

    def _filter(self) -> np.ndarray:
        """Return a membership filter on the fingerprints' high bits, built lazily in each task."""
        if self._may_hold is None:
            self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
            self._may_hold[
                [fingerprint >> (64 - _FILTER_BITS) for fingerprint in self._postings]
            ] = True
        return self._may_hold

    def _align_hits(
        self,
        hits: Iterable[tuple[int, int]],
        words: np.ndarray,
        min_coverage: float,
        band: int,
    ) -> Iterator[tuple[int, Alignment]]:
        diagonals_by_template = defaultdict(set)
        for doc_pos, fingerprint in hits:
            for template_id, template_pos in self._postings.get(int(fingerprint), ()):
                diagonals_by_template[template_id].add(doc_pos - template_pos)
        for template_id, diagonals in diagonals_by_template.items():
            template = self._templates[template_id]
            for alignment in _find_alignments(
                template, words, sorted(diagonals), min_coverage, band
            ):
                aligned_bytes = words[alignment.first : alignment.stop].tobytes()
                if all(
                    phrase.tobytes() in aligned_bytes
                    for phrase in self._fixed[template_id]
                ):
                    yield template_id, alignment


def _find_alignments(
    template: np.ndarray,
    words: np.ndarray,
    diagonals: list[int],
    min_coverage: float,
    band: int,
) -> Iterator[Alignment]:
    """Yield the alignments near the given diagonals that reach ``min_coverage``.

    Each aligned span is masked before searching for the next. Exact matches are handled first,
    since they have the highest possible score and need no score matrix.
    """
    remaining = words.copy()
    size = len(template)
    inexact_diagonals = []
    for diagonal in diagonals:
        if (
            diagonal >= 0
            and remaining[diagonal : diagonal + size].tobytes() == template.tobytes()
        ):
            yield Alignment(_MATCH * size, size, diagonal, diagonal + size)
            remaining[diagonal : diagonal + size] = 0
        else:
            inexact_diagonals.append(diagonal)
    for diagonal in inexact_diagonals:
        band_words = remaining[max(diagonal - band, 0) : diagonal + size + band]
        # Most candidates share only a boilerplate phrase and fail this bag-of-words check.
        while np.isin(template, band_words).mean() >= min_coverage:
            alignment = align(template, remaining, diagonal, band)
            if not alignment.n_matched or alignment.n_matched / size < min_coverage:
                break
            yield alignment
            remaining[alignment.first : alignment.stop] = 0


def _select_non_overlapping(
    candidates: Iterable[tuple[int, Alignment]],
) -> list[tuple[int, Alignment]]:
    """Greedily select non-overlapping alignments by score and return them in text order."""
    selected, covered_positions = [], set()
    for template_id, alignment in sorted(
        candidates, key=lambda pair: (-pair[1].score, pair[0])
    ):
        if covered_positions.isdisjoint(span := range(alignment.first, alignment.stop)):
            covered_positions.update(span)
            selected.append((template_id, alignment))
    return sorted(selected, key=lambda pair: pair[1].first)
