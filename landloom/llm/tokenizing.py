"""Encode documents using a tokenizer file from the ``tokenizers`` library.

Most tokenizers never merge across word boundaries, and most words in a corpus are repeats. Texts
are therefore split into words, each new word is encoded once and cached, and each document's token
ids are assembled from the cache. The ids and character spans match those from encoding the full
text in one call. Tokenizers that do merge across word boundaries fall back to full-text encoding.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from landloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    release_unused_memory,
    slice_batches,
)

# Per-worker cache limits; the least frequently used words are evicted. The word limit leaves room
# for a lookup's new words below 2 ** 20 entries, where Arrow's hash table grows fourfold.
MEMO_WORDS = 750_000
MEMO_BYTES = 16 << 20

_SLICES_PER_LOOKUP = 40
_WORDS_PER_CALL = 256
_WORD_END_SPACE = b" \t\n\r"
_WORD_END_MARKS = b".,;:!?"

# One sample from each character class that pre-tokenizer rules distinguish.
_PROBE_PIECES = (
    "the",
    "É",
    "中",
    "7",
    "'s",
    ".",
    ",",
    ";",
    ":",
    "!",
    "?",
    "-",
    "\u0301",
)
_PROBE_SPACES = (" ", "\t", "\n", "\r", "\u00a0")


class EncodedBatch(NamedTuple):
    """A batch of ``rows`` and their flattened token ``ids``, where row i starts at ``bounds[i]``.

    If requested, ``spans`` holds each token's start and end character offsets within its text.
    """

    rows: pa.RecordBatch
    ids: np.ndarray
    bounds: np.ndarray
    spans: np.ndarray | None = None

    def ended_by(self, end_id: int) -> EncodedBatch:
        """Return a new batch with ``end_id`` appended to each document and no spans."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return EncodedBatch(self.rows, ids, self.bounds + np.arange(len(self.bounds)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, with_spans: bool = False
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a function that encodes each batch's ``text`` column without adding special tokens.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = CachingEncoder(
        definition, with_spans=True, by_word=True
    ).agrees_with_whole_texts()
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Python workers reuse broadcast values across tasks, so cache the encoder there.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"], with_spans, by_word)
        return state["encoder"].encode(batches)

    return encode


class CachingEncoder:
    """Tokenizer wrapper that caches the tokens for each word."""

    def __init__(self, definition: str, with_spans: bool, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._by_word = by_word
        self._ends_space, self._ends_letter = _last_byte_tables()
        self._words = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)
        self._bounds = np.zeros(1, np.int64)
        self._ids = np.zeros(0, "<u4")
        self._spans = np.zeros((0, 2), np.int32)

    def agrees_with_whole_texts(self) -> bool:
        """Check whether per-word and full-text encoding match on all character-class triples."""
        tokenizer = self._tokenizer
        if tokenizer.pre_tokenizer is None:
            return False
        triples = itertools.product(_PROBE_PIECES + _PROBE_SPACES, repeat=3)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(
            itertools.chain(*triples, (f"a {text} a{text}." for text in added_tokens))
        )
        batch = pa.record_batch({"text": [probe]})

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        words = self._cut(batch["text"])[0].cast(pa.string()).to_pylist()
        expected = tokenizer.encode(probe, add_special_tokens=False)
        actual = next(self.encode([batch]))
        return (
            pre_tokenize(probe)
            == [piece for word in words for piece in pre_tokenize(word)]
            and expected.ids == actual.ids.tolist()
            and np.array_equal(expected.offsets, actual.spans)
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        slices = slice_batches(batches)
        while group := list(
            itertools.islice(slices, _SLICES_PER_LOOKUP if self._by_word else 1)
        ):
            yield from self._encode_group(group)
            group.clear()

    def _encode_group(self, batches: list[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        if len(self._words) > MEMO_WORDS:
            self._keep_most_used(MEMO_WORDS)
        while self._words.nbytes > MEMO_BYTES:
            self._keep_most_used(len(self._words) // 2)
        words, word_ids_by_batch, word_bounds = self._number_words(batches)
        release_unused_memory()
        self._remember(words)
        release_unused_memory()
        if self._with_spans:
            n_chars = pc.utf8_length(words.view(pa.string())).to_numpy()
        for batch, word_ids, bounds in zip(batches, word_ids_by_batch, word_bounds):
            np.add.at(self._uses, word_ids, np.float32(1))
            token_starts = self._bounds[word_ids]
            n_tokens = self._bounds[word_ids + 1] - token_starts
            token_idx = concat_ranges(token_starts, n_tokens)
            spans = None
            if self._with_spans:
                starts = sizes_to_offsets(n_chars[word_ids])
                word_offsets = starts[:-1] - np.repeat(
                    starts[bounds[:-1]], np.diff(bounds)
                )
                spans = (
                    self._spans.take(token_idx, axis=0)
                    + np.repeat(word_offsets, n_tokens)[:, None]
                )
            yield EncodedBatch(
                batch, self._ids[token_idx], sizes_to_offsets(n_tokens)[bounds], spans
            )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words with leading whitespace; return the words and per-text bounds."""
        data, text_bounds = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_word:
            candidates = (
                np.flatnonzero(data[2:] <= max(_WORD_END_SPACE + _WORD_END_MARKS)) + 2
            )
            next_byte = data[candidates]
            prev_bytes = (
                data[candidates - 2].astype(np.intp) << 8 | data[candidates - 1]
            )
            at_space = (
                np.isin(next_byte, list(_WORD_END_SPACE))
                & ~self._ends_space[prev_bytes]
            )
            at_punct = (
                np.isin(next_byte, list(_WORD_END_MARKS))
                & self._ends_letter[prev_bytes]
            )
            is_boundary[candidates[at_space | at_punct]] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, text_bounds)

    def _number_words(
        self, batches: list[pa.RecordBatch]
    ) -> tuple[pa.Array, list, tuple]:
        """Return the word dictionary (cached words first) and each batch's word ids and bounds."""
        words, word_bounds = zip(*(self._cut(batch["text"]) for batch in batches))
        all_words = pa.chunked_array([self._words, *words, pa.array([b""])])
        # Arrow's default memory pool would retain the large hash table after this call.
        encoded = pc.dictionary_encode(all_words, memory_pool=pa.system_memory_pool())
        word_ids = np.concatenate([chunk.indices for chunk in encoded.chunks])
        ids_by_chunk = np.split(
            word_ids, np.cumsum([len(chunk) for chunk in all_words.chunks[:-1]])
        )
        return encoded.chunks[-1].dictionary, ids_by_chunk[1:-1], word_bounds

    def _keep_most_used(self, count: int) -> None:
        """Keep the ``count`` most used words, decaying usage counts so stale entries age out."""
        keep_idx = np.sort(np.argsort(-self._uses, kind="stable")[:count])
        n_tokens = np.diff(self._bounds)[keep_idx]
        token_idx = concat_ranges(self._bounds[keep_idx], n_tokens)
        self._uses = self._uses[keep_idx] * (count / len(self._words))
        self._words = self._words.take(keep_idx)
        self._bounds, self._ids = sizes_to_offsets(n_tokens), self._ids[token_idx]
        if self._with_spans:
            self._spans = self._spans[token_idx]

    def _remember(self, words: pa.Array) -> None:
        ids = [self._ids]
        spans = [self._spans]
        n_tokens = [np.diff(self._bounds)]
        for start in range(len(self._words), len(words), _WORDS_PER_CALL):
            new_words = words.slice(start, _WORDS_PER_CALL).view(pa.string())
            texts = new_words.to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            n_tokens.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(new_words)
                )
            )
            if self._with_spans:
                offsets = itertools.chain.from_iterable(encoding.offsets)
                spans.append(np.fromiter(offsets, np.int32).reshape(-1, 2))
        self._uses = np.pad(self._uses, (0, len(words) - len(self._words)))
        self._words, self._bounds = words, sizes_to_offsets(
            np.concatenate(n_tokens)
        ).astype(np.int32)
        self._ids, self._spans = np.concatenate(ids), np.concatenate(spans)


def _last_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for whether a two-byte suffix may be whitespace or is alphanumeric."""
    ends_space, ends_alnum = np.zeros((2, 256, 256), bool)
    for char in map(chr, range(0x3001)):
        *leading_bytes, last_byte = char.encode()
        index = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if char.isspace():
            ends_space[index] = True
        elif char.isalnum() and len(leading_bytes) < 2:
            ends_alnum[index] = True
    return ends_space.ravel(), ends_alnum.ravel()
