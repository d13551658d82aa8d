"""64-bit hashing of byte ranges, words and shingles, processing texts in chunks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.llm.batches import (
    SLICE_BYTES,
    binary_array,
    changes,
    flatten_bytes,
    segment_ids,
    runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_WHITESPACE_PATTERN = re.compile(rb"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    return mix64(hashes * np.uint64(_GOLDEN_GAMMA) + next_values)


def strong_hashes(values: Iterable[bytes], key: bytes = b"") -> np.ndarray:
    """Return a 64-bit BLAKE2 hash of each value prefixed with ``key``.

    With a secret key, collisions can only occur by chance.
    """
    digests = b"".join([hashlib.blake2s(key + value).digest() for value in values])
    return np.frombuffer(digests, np.uint64)[::4].copy()


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count`` modulo 2 ** 64."""
    powers = np.full(count, base, np.uint64)
    n_filled = 1
    while n_filled < count:
        step = min(n_filled, count - n_filled)
        np.multiply(
            powers[:step], powers[n_filled - 1], out=powers[n_filled : n_filled + step]
        )
        n_filled += step
    return powers


class RollingHash:
    """Karp-Rabin hashes of arbitrary ranges of ``data``, using prefix sums modulo 2 ** 64.

    Collisions are easy to construct, so use these hashes to choose positions or buckets, never
    as proof of equality.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_GOLDEN_GAMMA, len(data) + 1)[1:] * data, out=self._sums[1:])
        self._undo = _powers(pow(_GOLDEN_GAMMA, -1, 2**64), len(data) + 1)

    def of_windows(self, width: int) -> np.ndarray:
        """Hash each sliding window of ``width`` bytes. Only the high bits are well mixed."""
        return (self._sums[width:] - self._sums[:-width]) * self._undo[:-width]

    def of_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        return mix64(sums + (ends - starts).astype(np.uint64))


class WordSpans(NamedTuple):
    """Ordered byte ranges of the words in ``data``, each with its source ``row`` index."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    per_row: np.ndarray

    def hashes(self, key: bytes = b"") -> np.ndarray:
        """Return :func:`strong_hashes` for all words, hashing each distinct word only once."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        with_gaps = binary_array(
            self.data, np.stack([self.starts, self.ends], axis=1).ravel()
        )
        encoded = with_gaps.take(np.arange(0, len(with_gaps), 2)).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return strong_hashes(vocabulary, key)[encoded.indices.to_numpy()]


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield consecutive zero-copy chunks of ``texts``, each with the index of its first row.

    A long text is split after whitespace and continues in the next chunk, so words stay intact.
    """
    (data, offsets), start = flatten_bytes(texts), 0
    while start < len(data):
        whitespace = _WHITESPACE_PATTERN.search(
            data, start + SLICE_BYTES + SLICE_BYTES // 4
        )
        stop = whitespace.end() if whitespace else len(data)
        first_row = int(np.searchsorted(offsets, start, "right")) - 1
        chunk_offsets = offsets[first_row : np.searchsorted(offsets, stop) + 1].clip(
            start, stop
        )
        yield first_row, binary_array(data[start:stop], chunk_offsets - start).view(
            pa.string()
        )
        start = stop


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    data, offsets = _flatten_with_separators(pc.ascii_lower(texts))
    return _words(data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))


def split_on_whitespace_and_punctuation(
    texts: pa.Array, keep_decimals: bool = False
) -> WordSpans:
    """Lowercase the texts and tokenize on whitespace and punctuation.

    With ``keep_decimals``, a dot between two digits is treated as part of the word.
    """
    data, offsets = _flatten_with_separators(pc.utf8_lower(texts))
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    in_word = is_letter | is_digit | (data >= 0x80)
    if keep_decimals:
        in_word[1:-1] |= (data[1:-1] == ord(".")) & is_digit[:-2] & is_digit[2:]
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 and E3 80 for general and CJK punctuation.
    latin = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    in_word[np.concatenate([latin, latin + 1, punct, punct + 1, punct + 2])] = False
    return _words(data, offsets, in_word)


def _flatten_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the texts to bytes, appending a space to each so that no word spans two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return flatten_bytes(pc.binary_join_element_wise(texts, empty, space))


def _words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return WordSpans(data, offsets, starts, ends, segment_ids(word_counts), word_counts)


def shingles(
    word_hashes: np.ndarray, row: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each shingle of ``size`` consecutive words.

    A text with fewer than ``size`` words produces a single shingle containing all of them.
    """
    combined = word_hashes
    is_complete = np.ones(len(word_hashes), bool)
    for step in range(1, size):
        is_complete[:-step] = row[step:] == row[:-step]
        is_complete[-step:] = False
        combined = (
            combined * np.uint64(_GOLDEN_GAMMA)
            + np.roll(word_hashes, -step) * is_complete
        )
    starts = np.flatnonzero(is_complete | (np.diff(row, prepend=-1) != 0))
    return starts, mix64(combined[starts])


def shingle_sets(
    texts: pa.Array, size: int, key: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with their row indices.

    Texts are tokenized with :func:`split_on_whitespace`. Beyond the current chunk, memory use is
    only 12 bytes per word.
    """
    words, word_rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    hash_chunks, row_chunks = [words], [word_rows]

    def flush_shingles(n_words: int) -> None:
        starts, hashes = shingles(words, word_rows, size)
        hash_chunks.append(hashes[starts < n_words])
        row_chunks.append(word_rows[starts[starts < n_words]])

    for first_row, chunk in iter_text_chunks(texts):
        # Carry the trailing words over to the next chunk. They form a complete shingle whenever
        # their text is long enough, so they are never mistaken for a short text.
        n_flushed = max(len(words) - size, np.searchsorted(word_rows, first_row))
        flush_shingles(n_flushed)
        spans = split_on_whitespace(chunk)
        words = np.concatenate([words[n_flushed:], spans.hashes(key)])
        word_rows = np.concatenate(
            [word_rows[n_flushed:], spans.row + first_row], dtype=np.int32
        )
    flush_shingles(len(words))
    hashes = np.concatenate(hash_chunks)
    row_ids = np.concatenate(row_chunks)
    del hash_chunks[:], row_chunks[:]
    for start, stop in runs(row_ids):
        hashes[start:stop].sort()
    is_first_occurrence = changes(row_ids, hashes)
    return hashes[is_first_occurrence], row_ids[is_first_occurrence]
