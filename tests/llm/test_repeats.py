import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import queries
from landloom.llm.batches import flatten_bytes
from landloom.llm.hashing import RollingHash
from landloom.llm.prefix_free import (
    Widths,
    sort_corpus_windows,
    build_dictionary_and_parse,
    parse,
)
from landloom.llm.repeats import (
    remove_repeats,
    find_repeated_spans,
    deduplicate_substrings,
)
from tests.llm.corpora import COLLIDING_WORDS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, plain


def brute_force_repeated_spans(rows, min_bytes):
    """Yield each document's ID, its repeated byte spans, and the bytes left after removing them."""
    seen = set()
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1][1] = start + min_bytes
            else:
                spans.append([start, start + min_bytes])
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, spans, b"".join(
            data[a:b] for a, b in zip(offsets[0::2], offsets[1::2])
        )


def make_repetitive_corpus():
    rng = random.Random(0)
    source = generate_text(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ab" * 400,
        "ba" * 90,
        "\0" * 500,
        "é" * 300,
        generate_text(3, 12) * 9,
    ]
    for n in range(250):
        starts = rng.choices(range(len(source)), k=3)
        excerpts = [source[start : start + rng.randint(60, 220)] for start in starts]
        texts.append(
            generate_text(1000 + n, 10).join(
                [*excerpts, generate_text(1, 25), generate_text(2, 9), ""]
            )
        )
    texts += ["".join(rng.choices("aaaaaaaaaaaaaaaaaaaab", k=2000)) for _ in range(5)]
    texts += [generate_text(4, 60)] * 120 + [
        "q" * 99,
        "r" * 100,
        "s" * 101,
        "q" * 99,
        "r" * 100,
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), max_size=5),
    st.integers(1, 12),
    st.integers(0, 11),
)
def test_phrases_cover_each_window_once_and_sort_groups_duplicates(
    texts, trigger_width, extra_width
):
    widths = Widths(trigger_width + extra_width, trigger_width)
    data, bounds = flatten_bytes(pa.array([*texts, "b" * widths.window]))
    phrases = list(
        zip(*parse(RollingHash(data).of_windows(trigger_width), bounds, widths))
    )
    starts = [
        start + shift for start, n_windows, _ in phrases for shift in range(n_windows)
    ]
    limits = zip(bounds, bounds[1:] - widths.window + 1)
    assert starts == [start for low, high in limits for start in range(low, high)]

    contexts = [
        bytes(data[start : start + n + widths.window - 1]) for start, n, _ in phrases
    ]
    order, is_group_start = sort_corpus_windows(
        pa.array(contexts), np.array([p[2] for p in phrases]), widths
    )
    windows = [bytes(data[starts[index] :][: widths.window]) for index in order]
    assert is_group_start.tolist() == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]
    assert is_group_start.sum() == len(set(windows))


def test_dictionary_and_parse_sort_windows_lexicographically():
    # Every "c" is a trigger and every window contains one, so a single parse covers the text.
    text = "".join(random.Random(0).choices(["ac", "abc", "bbac", "c"], k=400)).encode()
    data = np.frombuffer(text, np.uint8)
    widths = Widths(9, 1)
    rolling_hashes = np.where(data == ord("c"), np.uint64(0), np.uint64(2**63))
    starts, n_windows, lead = parse(rolling_hashes, np.array([0, len(text)]), widths)
    contexts = pa.array(
        [text[start : start + n + 8] for start, n in zip(starts, n_windows)]
    )
    windows = [
        text[start : start + 9]
        for start in sort_corpus_windows(contexts, lead, widths)[0]
    ]
    assert windows == sorted(text[start : start + 9] for start in range(len(text) - 8))


def test_phrase_ranks_reconstruct_and_sort_texts_with_compact_dictionary():
    source, width = generate_text(0, 600).encode(), 8
    texts = [
        source[start:stop]
        for start in (0, 5, 900)
        for stop in range(1000, len(source), 7)
    ]
    dictionary, ranks = build_dictionary_and_parse(pa.array(texts), width)
    phrases = [b"", *dictionary.to_pylist()]
    assert phrases == sorted(set(phrases))
    assert sum(map(len, phrases)) < sum(map(len, texts)) / 10
    assert [
        phrases[first] + b"".join(phrases[n][width:] for n in rest)
        for first, *rest in ranks
    ] == texts
    assert [texts[n] for n in np.lexsort(ranks.T[::-1])] == sorted(texts)


@pytest.mark.parametrize(
    "min_bytes, crowded", [(100, 500_000), (100, 300), (100, 0), (7, 1000)]
)
def test_repeated_spans_match_brute_force(spark, min_bytes, crowded):
    rows = make_repetitive_corpus()
    df = documents(spark, [*rows, *rows[::9], (None, generate_text(0, 1500))])
    expected = [
        row[:2] for row in brute_force_repeated_spans(rows, min_bytes) if row[1]
    ]
    assert_same_rows(find_repeated_spans(df, min_bytes, crowded), expected)


def test_finds_repeats_throughout_multi_megabyte_text(spark):
    unique_text = generate_text(5, 280_000)
    rows = [
        (1, unique_text + unique_text[1000:-777]),
        (2, f"start {unique_text[-5000:]} end"),
        (3, None),
    ]
    actual_df = remove_repeats(documents(spark, rows)).select(
        "doc_id", "removed", "kept"
    )
    assert_same_rows(actual_df, brute_force_repeated_spans(rows, 100))


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    shared = generate_text(1, 30)
    rows = [(1, f"é{shared}é"), (2, f"<ũ{shared}è>"), (3, shared), (4, None), (5, "")]
    df = documents(spark, rows)
    expected_df = documents(spark, [rows[0], (2, "<>"), *rows[3:]])
    assert sorted(plain(deduplicate_substrings(df.union(df)))) == sorted(
        plain(expected_df)
    )


def test_rolling_hash_collisions_are_not_repeats(spark):
    prefix = "the quick brown fox jumps over the lazy dog and then runs far away into the woods "
    rows = [(n, prefix + word) for n, word in enumerate(COLLIDING_WORDS)]
    assert find_repeated_spans(documents(spark, rows).coalesce(1)).isEmpty()


def test_empty_input_has_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    expected = []
    for doc_id, spans, remaining in brute_force_repeated_spans(
        sample_texts.items(), 100
    ):
        n_bytes = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc_id, n_bytes, n_bytes - len(remaining), len(spans), digest))
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)
