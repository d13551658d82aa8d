import functools
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from landloom.llm import tokenizing
from landloom.llm.tokenizing import CachingEncoder
from tests.llm.corpora import BYTE_BPE, EDGE_CASE_TEXTS, WORD_BPE, generate_text

TEXT_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 ᠎.,;:!?'-7aZèàß中́", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@functools.cache
def encoder_and_tokenizer(path):
    return CachingEncoder(
        Path(path).read_text(), with_spans=True, by_word=True
    ), Tokenizer.from_file(path)


def assert_matches_unchunked_encoding(encoder, tokenizer, texts):
    batches = list(
        encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    )
    actual = [
        (
            batch.ids[start:stop].tolist(),
            list(map(tuple, batch.spans[start:stop].tolist())),
        )
        for batch in batches
        for start, stop in zip(batch.bounds, batch.bounds[1:])
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    assert actual == [(encoding.ids, encoding.offsets) for encoding in expected]


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    assert_matches_unchunked_encoding(*encoder_and_tokenizer(path), texts)


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE], ids=["bytes", "words"])
@pytest.mark.parametrize("bound", ["MEMO_BYTES", "MEMO_WORDS"])
def test_cache_eviction_does_not_change_encoding(path, bound, monkeypatch):
    monkeypatch.setattr(tokenizing, bound, 100)
    encoder, tokenizer = encoder_and_tokenizer(path)
    assert encoder.agrees_with_whole_texts()
    for texts in (
        [generate_text(1, 300)],
        [""],
        EDGE_CASE_TEXTS[1:],
        [generate_text(1, 400)],
    ):
        assert_matches_unchunked_encoding(encoder, tokenizer, texts)


@pytest.mark.parametrize(
    "splitter",
    [
        pre_tokenizers.ByteLevel(add_prefix_space=True),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ],
)
def test_tokenizer_with_cross_word_context_requires_full_text_encoding(splitter):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.pre_tokenizer = splitter
    assert not CachingEncoder(
        tokenizer.to_str(), with_spans=True, by_word=True
    ).agrees_with_whole_texts()
    full_text_encoder = CachingEncoder(
        tokenizer.to_str(), with_spans=True, by_word=False
    )
    assert_matches_unchunked_encoding(full_text_encoder, tokenizer, EDGE_CASE_TEXTS[1:])
