"""Prefix-free parsing, used to sort a text's *windows* (its fixed-length substrings).

A *trigger* is a short string whose rolling hash is small. A phrase runs up to the end of the next
trigger, so no phrase suffix that contains a whole trigger is a prefix of another one. Two text
positions can therefore be compared by their phrase suffixes in the dictionary, with ties broken
by the parse suffixes that follow. See Boucher et al.,
"Prefix-Free Parsing for Building Big BWTs" (2019).

Here suffixes are sorted only up to the window length. Ranges whose windows contain no trigger
are parsed again with twice as many triggers, until every window has one. A window's trigger then
depends only on its bytes, so sharding phrases by trigger co-locates equal windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)
from landloom.llm.hashing import RollingHash

# The modulus of each successive parsing pass: about one string in this many is a trigger.
_MODULI = (128, 64, 32, 16, 8, 4, 2, 1)


class Widths(NamedTuple):
    """Window and trigger widths in bytes."""

    window: int
    trigger: int


class Phrases(NamedTuple):
    """Phrases covering ``n_windows`` windows from ``start``, with a trigger at ``start + lead``."""

    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray


def parse(hashes: np.ndarray, text_offsets: np.ndarray, widths: Widths) -> Phrases:
    """Partition all windows of the texts into phrases, given the rolling hash at each byte."""
    high_byte = (hashes >> np.uint64(56)).astype(np.uint8)
    max_lead = widths.window - widths.trigger
    lows = text_offsets[:-1]
    highs = text_offsets[1:] - widths.window + 1
    phrases_by_pass = []
    for modulus in _MODULI:
        lows, highs = lows[lows < highs], highs[lows < highs]
        triggers = (
            np.flatnonzero(high_byte <= 256 // modulus - 1) if len(lows) else lows
        )
        first = np.searchsorted(triggers, lows)
        counts = np.searchsorted(triggers, highs + max_lead) - first
        range_idx = segment_ids(counts)
        trigger_idx = concat_ranges(first, counts)
        trigger, after_previous = triggers[trigger_idx], np.where(
            trigger_idx, triggers[trigger_idx - 1] + 1, 0
        )
        start = np.maximum.reduce([after_previous, trigger - max_lead, lows[range_idx]])
        stop = np.minimum(trigger + 1, highs[range_idx])
        start, stop, trigger = (
            column[start < stop] for column in (start, stop, trigger)
        )
        phrases_by_pass.append(Phrases(start, stop - start, trigger - start))
        lows = np.sort(np.append(lows, stop))
        highs = np.sort(np.append(start, highs))
    phrases = Phrases(*map(np.concatenate, zip(*phrases_by_pass)))
    order = np.argsort(phrases.start, kind="stable")
    return Phrases(*(column[order] for column in phrases))


def sort_corpus_windows(
    contexts: pa.Array, lead: np.ndarray, widths: Widths
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted window indices and a mask of windows that differ from their predecessor.

    A *context* is a phrase plus as much of the following parse as its windows cover. Windows are
    indexed consecutively across contexts. Equal windows are adjacent in the output, and windows
    from the same parsing pass are in lexicographic byte order.
    """
    data, offsets = flatten_bytes(contexts)
    n_windows = np.diff(offsets) - widths.window + 1
    phrase_ends = offsets[:-1] + lead + widths.trigger
    phrases_and_tails = binary_array(
        data, np.append(np.column_stack([offsets[:-1], phrase_ends]), len(data))
    )
    context_idx = segment_ids(n_windows)
    window_offset = concat_ranges(0, n_windows)

    dictionary_ranks = _dictionary_ranks(
        phrases_and_tails[0::2], n_windows, context_idx, window_offset
    )
    parse_suffixes = _extract_substrings(
        data, phrase_ends - widths.trigger, offsets[1:]
    )
    parse_ranks, lcp = _parse_ranks(parse_suffixes, widths)
    order = np.argsort(dictionary_ranks * len(contexts) + parse_ranks[context_idx])

    tied = np.flatnonzero(np.diff(dictionary_ranks[order]) == 0)
    left, right = order[tied], order[tied + 1]
    bytes_from_trigger = widths.window - lead[context_idx[right]] + window_offset[right]
    pair_lcp = _range_minima(
        lcp, parse_ranks[context_idx[left]], parse_ranks[context_idx[right]]
    )
    differs = np.ones(len(order), bool)
    differs[tied + 1] = pair_lcp < bytes_from_trigger
    return order, differs


def build_dictionary_and_parse(
    texts: pa.Array, trigger_width: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct phrases, and each text encoded as a row of phrase ranks.

    Each phrase starts with the trigger that ends the previous one. Ranks are 1-based and rows are
    zero-padded. Only a final phrase can be a prefix of another, so rows sort like their texts.
    """
    data, offsets = flatten_bytes(texts)
    hashes = RollingHash(data).of_windows(trigger_width)
    triggers = np.flatnonzero(hashes < np.uint64(2**64 // _MODULI[0]))
    is_inner = (
        triggers + trigger_width < offsets[offsets.searchsorted(triggers, "right")]
    )
    starts = np.union1d(offsets[:-1], triggers[is_inner])
    row_idx = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + trigger_width, offsets[row_idx + 1]
    )

    encoded = _extract_substrings(data, starts, ends).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    n_phrases = np.bincount(row_idx)
    ranks = np.zeros((len(texts), n_phrases.max()), np.int32)
    ranks[row_idx, concat_ranges(0, n_phrases)] = (
        np.argsort(order)[encoded.indices.to_numpy()] + 1
    )
    return encoded.dictionary.take(order), ranks


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy short, possibly overlapping byte ranges into a binary array."""
    sizes = ends - starts
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, sizes.max())), sizes.max()
    )
    return binary_array(
        windows[starts][np.arange(sizes.max()) < sizes[:, None]],
        sizes_to_offsets(sizes),
    )


def _dictionary_ranks(
    phrases: pa.Array,
    n_windows: np.ndarray,
    context_idx: np.ndarray,
    window_offset: np.ndarray,
) -> np.ndarray:
    """Return each window's dense rank in the suffix array of the distinct phrases."""
    encoded = phrases.dictionary_encode()
    phrase_ids = encoded.indices.to_numpy()
    n_suffixes = np.zeros(len(encoded.dictionary), np.int64)
    np.maximum.at(n_suffixes, phrase_ids, n_windows)
    longest_first = np.argsort(-n_suffixes)
    dictionary = encoded.dictionary.take(longest_first)
    suffixes = [
        pc.binary_slice(
            dictionary[: np.count_nonzero(n_suffixes > start)], start, 2**30
        )
        for start in range(n_suffixes.max())
    ]
    ranks = (
        pc.rank(pa.concat_arrays(suffixes), tiebreaker="dense")
        .to_numpy()
        .view(np.int64)
    )
    part_offsets = sizes_to_offsets([len(part) for part in suffixes])
    return ranks[
        part_offsets[window_offset] + np.argsort(longest_first)[phrase_ids][context_idx]
    ]


def _parse_ranks(suffixes: pa.Array, widths: Widths) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse's suffix array ranks and its longest common prefix (LCP) array, in bytes."""
    _, phrase_ranks = build_dictionary_and_parse(suffixes, widths.trigger)
    suffix_array = np.lexsort(phrase_ranks.T[::-1])
    data, offsets = flatten_bytes(suffixes.take(suffix_array))
    sizes = np.diff(offsets)
    in_bounds = np.arange(sizes.max() + 1) < sizes[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = data
    matches = (padded[1:] == padded[:-1]) & in_bounds[1:] & in_bounds[:-1]
    return np.argsort(suffix_array), matches.argmin(axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using sparse-table doubling."""
    minima = np.zeros(len(starts), values.dtype)
    pending, width = np.arange(len(starts)), 1
    while len(pending):
        start, stop = starts[pending], stops[pending]
        minima[pending] = np.minimum(values[start], values[stop - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[stop - start >= width]
    return minima
