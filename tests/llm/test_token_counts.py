import random
import re

import pytest

from landloom.llm import queries
from landloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
    count_tokens_by_span,
)
from tests.llm.corpora import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    documents,
    encode_texts,
    generate_text,
)
from tests.support import assert_same_rows, frame, plain


def attribute_tokens_to_spans(encoding, spans, rule):
    """Compute the expected token counts by mapping each character to its span.

    ``spans`` must be sorted, non-overlapping ``(name, start, end)`` tuples.
    """
    span_by_char = {
        char: n for n, (_, start, end) in enumerate(spans) for char in range(start, end)
    }
    span_counts = [[*span, 0, 0] for span in spans]
    n_outside = 0
    for start, end in encoding.offsets:
        span_ids = [
            span_by_char[char] for char in range(start, end) if char in span_by_char
        ]
        if not span_ids:
            n_outside += 1
            continue
        max_overlap_id = max(span_ids, key=span_ids.count)
        counts = span_counts[
            {"first": span_ids[0], "last": span_ids[-1], "most": max_overlap_id}[rule]
        ]
        counts[3] += 1
        counts[4] += len(set(span_ids)) > 1
    return len(encoding.ids), n_outside, span_counts


def expected_section_counts(rows, tokenizer_path, section_pattern, rule):
    for (doc_id, text), encoding in zip(
        rows, encode_texts(tokenizer_path, [text for _, text in rows])
    ):
        matches = [
            match
            for match in re.finditer(section_pattern, text or "", re.DOTALL)
            if match[0]
        ]
        spans = [(str(index), *match.span()) for index, match in enumerate(matches)]
        yield doc_id, *attribute_tokens_to_spans(encoding, spans, rule)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
def test_tokens_crossing_section_boundaries_follow_attribution_rule(spark, path, rule):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 20_000)),
        *[(30, "the other one")] * 2,
    ]
    actual_df = count_tokens_by_section(documents(spark, rows), path, "[o ]", rule)
    assert_same_rows(
        actual_df, expected_section_counts(rows, path, r".*?(?:[o ]|\Z)", rule)
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_handles_unordered_empty_and_non_contiguous_spans(spark, rule):
    rng, rows, expected = random.Random(0), [], []
    texts = [generate_text(seed, 12) for seed in range(60)]
    for doc_id, (text, encoding) in enumerate(
        zip(texts, encode_texts(BYTE_BPE, texts))
    ):
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(25)))
        spans = [
            (f"{n:02}", *offsets[2 * n : 2 * n + 2]) for n in range(len(offsets) // 2)
        ]
        rows.append((doc_id, text, rng.sample(spans, len(spans))))
        expected.append((doc_id, *attribute_tokens_to_spans(encoding, spans, rule)))
    schema = (
        "doc_id long, text string, marks array<struct<name string, start int, end int>>"
    )
    assert_same_rows(
        count_tokens_by_span(frame(spark, schema, rows), "marks", BYTE_BPE, rule),
        expected,
    )


def test_clips_out_of_bounds_and_overlapping_spans(spark):
    spans = [("a", -5, 7), ("b", 3, 99), ("c", 4, 5), ("open", None, 3), None]
    rows = [(1, "one two three", spans), (2, "one", None), (3, None, [(None, 0, 4)])]
    schema = (
        "doc_id long, text string, spans array<struct<name string, start int, end int>>"
    )
    assert sorted(
        plain(count_tokens_by_span(frame(spark, schema, rows), "spans", BYTE_BPE))
    ) == [
        (1, 3, 0, (("a", 0, 7, 2, 0), ("b", 7, 13, 1, 0), ("c", 13, 13, 0, 0))),
        (2, 1, 1, ()),
        (3, 0, 0, ((None, 0, 0, 0, 0),)),
    ]


def test_fields_are_concatenated_before_encoding(spark):
    rows = [(1, "inter", "national law"), (2, None, "law")]
    df = frame(spark, "doc_id long, title string, text string", rows)
    assert sorted(
        plain(count_tokens_by_field(df, ["title", "text"], BYTE_BPE, separator=""))
    ) == [
        (1, 2, 0, (("title", 0, 5, 0, 0), ("text", 5, 17, 2, 1))),
        (2, 1, 0, (("title", 0, 0, 0, 0), ("text", 0, 3, 1, 0))),
    ]
    default_separator_df = count_tokens_by_field(df, ["title", "text"], BYTE_BPE)
    assert [row.n_outside for row in default_separator_df.collect()] == [1, 1]


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert count_tokens_by_section(documents(spark, []), BYTE_BPE).count() == 0
    with pytest.raises(ValueError, match="rule"):
        count_tokens_by_section(documents(spark, []), BYTE_BPE, rule="middle")


def test_query_counts_tokens_per_line_on_sample_data(spark, data_dir, sample_texts):
    expected = expected_section_counts(
        list(sample_texts.items()), BYTE_BPE, r".*?(?:\n\s*|\Z)", "most"
    )
    assert_same_rows(queries.section_token_counts(spark, data_dir), expected)
