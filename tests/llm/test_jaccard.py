import itertools
import random
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from landloom import runtime
from landloom.llm import jaccard, queries
from tests.llm.corpora import COLLIDING_WORDS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, frame


def ngram_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[n:] for n in range(min(size, len(words))))))


def brute_force_similar_pairs(ngram_sets, threshold):
    for (id_a, a), (id_b, b) in itertools.combinations(sorted(ngram_sets.items()), 2):
        if (n_shared := len(a & b)) and Fraction(n_shared, len(a | b)) >= Fraction(
            str(threshold)
        ):
            yield id_a, id_b, n_shared, n_shared / len(a | b)


def components(texts, size, threshold):
    ngram_sets = {doc_id: ngram_set(text, size) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in ngram_sets}
    for id_a, id_b, *_ in brute_force_similar_pairs(ngram_sets, threshold):
        if groups[id_a] is not groups[id_b]:
            groups.update(
                dict.fromkeys(groups[id_a] | groups[id_b], groups[id_a] | groups[id_b])
            )
    return [
        (doc_id, len(ngram_sets[doc_id]), min(group))
        for doc_id, group in groups.items()
    ]


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice([f"edit{seed}", "common", ""])
    return " ".join(words)


def make_edge_case_corpus():
    """Build near-threshold variants (original excluded), sliding windows, shared passages and edge cases."""
    base = generate_text(1, 120)
    passage = generate_text(2, 90)
    words = generate_text(3, 400).split()
    texts = [edited(base, seed, seed % 5 + 1) for seed in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{generate_text(seed, seed % 25)} {passage}" for seed in range(100, 160)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *COLLIDING_WORDS,
        "a b",
        "A\tB ",
        "a b a",
        "É",
        "é",
        texts[0],
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    return dict(zip(ids, texts))


def test_components_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_HOLDERS", 16)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(runtime, "BLOOM_WORDS", 1)
    texts = make_edge_case_corpus()
    rows = [
        *texts.items(),
        *list(texts.items())[:9],
        (None, "no id"),
        (next(iter(texts)), ""),
    ]
    result_df = jaccard.jaccard_components(documents(spark, rows), 4, 0.85)
    assert_same_rows(result_df, components(texts, 4, 0.85))


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (1, 0.5)])
def test_join_finds_all_links_between_equivalence_classes(spark, size, threshold):
    words = [f"w{n}" for n in range(19 + size)]
    # The first two added texts have a Jaccard similarity of exactly 0.85.
    texts = make_edge_case_corpus() | {
        600 + start: " ".join(words[start:]) for start in (0, 3, 4)
    }
    ngram_sets = {doc_id: ngram_set(text, size) for doc_id, text in texts.items()}
    class_ids = {
        ngrams: doc_id
        for doc_id, ngrams in sorted(ngram_sets.items(), reverse=True)
        if ngrams
    }
    members_df, links_df = jaccard.jaccard_join(
        documents(spark, texts.items()), size, threshold
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(ngrams), class_ids.get(ngrams, doc_id))
            for doc_id, ngrams in ngram_sets.items()
        ],
    )
    assert_same_rows(
        links_df,
        brute_force_similar_pairs(
            {doc_id: ngram_sets[doc_id] for doc_id in class_ids.values()}, threshold
        ),
    )
    n_links = Counter(
        doc_id
        for link in brute_force_similar_pairs(ngram_sets, threshold)
        for doc_id in link[:2]
    )
    link_counts_df = jaccard.count_links(jaccard.JaccardJoin(members_df, links_df))
    assert_same_rows(
        link_counts_df["doc_id", "n_links"],
        [(doc_id, n_links[doc_id]) for doc_id in ngram_sets],
    )


def test_overlaps_are_counted_per_fragment(spark):
    rows = [(1, 1, {7: 2, 8: 3}), (2, 1, {8: 3, 9: 1})]
    rows += [(1, 2, {5: 4}), (2, 2, {5: 4}), (1, 3, {6: 1})]
    segments_df = spark.createDataFrame(
        rows, "doc_id long, fragment int, segment map<long, int>"
    )
    overlaps_df = jaccard.partial_overlaps(
        frame(spark, "centre long, doc_id long", [(1, 2)]), segments_df
    )
    assert_same_rows(overlaps_df, [(1, 2, 1, 3), (1, 2, 2, 4)])


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_partial_overlaps = jaccard.partial_overlaps

    def spy_partial_overlaps(pairs, segments):
        pair_counts.append(pairs.count())
        return original_partial_overlaps(pairs, segments)

    monkeypatch.setattr(jaccard, "partial_overlaps", spy_partial_overlaps)
    base = generate_text(1, 200)
    long_text = " ".join(f"w{n}" for n in range(400_000))
    texts = [
        *(edited(base, seed, 1) for seed in range(3000)),
        long_text,
        f"{long_text} more",
    ]
    result_df = jaccard.jaccard_components(documents(spark, enumerate(texts)), 4, 0.85)
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 3000), (3000, 2)])
    assert_same_rows(
        result_df.filter("doc_id >= 3000").select("n_shingles"), zip([399_997, 399_998])
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard.jaccard_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NGRAM_COMPONENTS_SQL).fetchall()
    assert_same_rows(queries.ngram_components(spark, data_dir), expected)
