"""Test that processing text in chunks bounds memory usage without changing the results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import hashing, toxicity
from landloom.llm.licenses import TemplateIndex
from landloom.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpora import COLLIDING_WORDS, documents, generate_text
from tests.support import assert_same_rows

INDEX = TemplateIndex(["a é a", "é é a a"], 2, 2)
TEXT_PROCESSORS = {
    "shingles": lambda texts: hashing.shingle_sets(texts, 3),
    "terms": lambda texts: toxicity._build_examples(texts, None),
    "licenses": lambda texts: list(INDEX.matches(texts, 0.85, 4)),
}


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
@settings(deadline=None)
@given(st.lists(st.text("aé  \n", max_size=40), max_size=6), st.integers(1, 12))
def test_results_are_independent_of_chunk_size(reader, texts, chunk_size):
    expected = TEXT_PROCESSORS[reader](pa.array(texts, pa.string()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hashing, "SLICE_BYTES", chunk_size)
        np.testing.assert_equal(
            TEXT_PROCESSORS[reader](pa.array(texts, pa.string())), expected
        )


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
def test_peak_memory_is_bounded_for_20mb_text(reader):
    texts = pa.array([generate_text(0, 50_000) * 45])
    tracemalloc.start()
    TEXT_PROCESSORS[reader](texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert texts.nbytes > 19e6 and peak_bytes < 110e6


def test_words_with_colliding_rolling_hashes_remain_distinct(spark):
    rows = [*enumerate(COLLIDING_WORDS), (2, " x ".join([*COLLIDING_WORDS, ""]))]
    groups_df = near_duplicate_groups(documents(spark, rows), shingle_words=2)
    assert_same_rows(groups_df, [(0, 1, 0, True), (1, 1, 1, True), (2, 3, 2, True)])
