import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from landloom import runtime
from landloom.llm import minhash, near_duplicates, queries
from landloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, plain


def shingle_set(text, size):
    words = tuple((text or "").encode().lower().split())
    return {words[n : n + size] for n in range(max(len(words) - size + 1, 1)) if words}


def brute_force_clusters(rows, size):
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        smaller, larger = sorted((shingles[left_id], shingles[right_id]), key=len)
        if (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and right_id not in groups[left_id]
        ):
            if 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger)):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]


def edited(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_corpus(size):
    """Build exact duplicates, near-threshold edit chains and clusters, and texts sharing boilerplate."""
    rng = random.Random(size)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB ", "É b", "é b"]
    for seed in range(8):
        texts += [
            edited(generate_text(seed, 40 * size), rng.randrange(7), rng)
            for _ in range(25)
        ]
        chain = [generate_text(seed + 100, 40 * size)]
        for _ in range(12):
            chain.append(edited(chain[-1], rng.randint(2, 5), rng))
        texts += chain
    texts += [
        f"{generate_text(200, 100)} {generate_text(300 + n, 8 + n % 30)}"
        for n in range(120)
    ]
    texts += [generate_text(201, 30)] * 200 + [
        generate_text(202, 30_000),
        edited(generate_text(202, 30_000), 50, rng),
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("size, as_if_huge", [(2, False), (5, True)])
def test_groups_match_brute_force(spark, monkeypatch, size, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(near_duplicates, "_FIRST_COMPARISONS", 1)
        monkeypatch.setattr(near_duplicates, "_TILE_MEMBERS", 4)
        monkeypatch.setattr(near_duplicates, "_FEW_STRAYS", 2)
        monkeypatch.setattr(near_duplicates, "_COMPARISONS_PER_MOVE", 0)
    rows = make_near_duplicate_corpus(size)
    df = documents(spark, [*rows, *rows[::7], (None, "no id")])
    assert_same_rows(near_duplicate_groups(df, size), brute_force_clusters(rows, size))


def test_links_similar_members_that_do_not_match_bucket_centre(spark, monkeypatch):
    # With one single-row band, the two longer texts never share a bucket without the shorter one.
    monkeypatch.setattr(
        near_duplicates.Banding, "for_threshold", lambda *_: minhash.Banding(1, 1)
    )
    prefix, rows = generate_text(1, 300), []
    for n in range(20):
        longer = f"{prefix} {generate_text(50 + n, 100)}"
        rows += [(10 + 2 * n, longer), (11 + 2 * n, f"{longer} end")]
    rows.append((0, prefix))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), 2), brute_force_clusters(rows, 2)
    )


def make_templated_documents(n_documents):
    """Yield documents generated from one template with eight placeholders.

    Pairwise Jaccard similarity is 0.72 to 0.78, except for the few pairs that share three values.
    """
    rng = random.Random(n_documents)
    template = [f"word{n}" for n in range(100)]
    substitutions = [
        rng.choices(range(n_documents // 8), k=8) for _ in range(n_documents)
    ]
    for n in range(1, n_documents, 20):
        substitutions[n][:3] = rng.choice(substitutions)[:3]
    for doc_id, values in enumerate(substitutions):
        template[10:90:10] = (f"name{n}" for n in values)
        yield doc_id, " ".join(template)


def cluster_by_overlap_matrix(rows):
    """Like ``brute_force_clusters``, for large inputs with 99 bigrams per text and sequential IDs from 0."""
    inverted_index = defaultdict(list)
    overlaps = np.zeros((len(rows), len(rows)), np.uint8)
    for doc_id, text in rows:
        for shingle in shingle_set(text, 2):
            inverted_index[shingle].append(doc_id)
    for ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps[np.ix_(ids, ids)] += n_shingles
    groups = np.arange(len(rows))
    for edge in np.argwhere(np.triu(overlaps >= 88, 1)):
        groups[groups == groups[edge].max()] = groups[edge].min()
    return [
        (n, 99, group_id, n == group_id) for n, group_id in enumerate(groups.tolist())
    ]


@pytest.mark.parametrize("n_documents", [2000, 4000, 8000])
def test_comparisons_per_document_are_bounded_just_below_threshold(
    spark, monkeypatch, n_documents
):
    def count_comparisons(members, threshold):
        comparisons.append(
            members.selectExpr("sum(int(is_centre) * n_members)").first()[0]
        )
        return original_fn(members, threshold)

    comparisons = []
    original_fn = near_duplicates._rays
    rows = list(make_templated_documents(n_documents))
    monkeypatch.setattr(near_duplicates, "_rays", count_comparisons)
    actual_df = near_duplicate_groups(documents(spark, rows), 2)
    print(f"{n_documents} documents: {sum(comparisons)} comparisons")
    assert_same_rows(actual_df, cluster_by_overlap_matrix(rows))
    assert 0 < sum(comparisons) < 100 * n_documents


def test_deduplicates_at_exact_threshold_and_preserves_columns(spark):
    df = documents(
        spark, enumerate(["a b c d e", "a b c d e f", "p q r s", "p q r s t"], 1)
    )
    deduplicated_df = drop_near_duplicates(df.union(df), shingle_words=2)
    assert sorted(plain(deduplicated_df)) == sorted(plain(df.filter("doc_id != 2")))


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n_words", [10, 100, 2000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    texts = []
    for pair in range(40):
        words = [f"w{pair}-{n}" for n in range(n_words)]
        texts += [
            " ".join(words[: n_words * 8 // 10]),
            " ".join(words[n_words * 2 // 10 :]),
        ]
    shingles = minhash.shingle_sets(pa.array(texts), 1)
    signatures = minhash.signatures(*shingles, len(texts), minhash.probe_orders(343))
    assert all(
        set(signatures[row]) <= set(shingles[0][shingles[1] == row])
        for row in range(len(texts))
    )
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)


def test_parity_bitmaps_give_close_lower_bound_on_symmetric_difference(spark):
    texts = [
        edited(generate_text(0, 100 + 4 * n), 3, random.Random(n)) for n in range(15)
    ]
    texts.append(generate_text(0, 900))
    bitmaps_df = minhash.parity_bitmaps(
        documents(spark, enumerate(texts))["doc_id", "text"], 2, 4
    )
    pairs_df = bitmaps_df.join(
        bitmaps_df.toDF("other", "other_bitmap"), expr("doc_id < other")
    )
    bounds_df = pairs_df.select(
        "doc_id",
        "other",
        minhash.symmetric_difference_lower_bound("bitmap", "other_bitmap"),
    )
    for left_id, right_id, bound in bounds_df.collect():
        difference = len(
            shingle_set(texts[left_id], 2) ^ shingle_set(texts[right_id], 2)
        )
        assert (0.6 * difference if right_id < 15 else 0) <= bound <= difference


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_false_negative_rate(threshold):
    n_bands, n_rows = minhash.Banding.for_threshold(threshold, 1e-5)
    assert (1 - threshold**n_rows) ** n_bands <= 1e-5


def test_query_matches_brute_force_on_sample_data(spark, data_dir, sample_texts):
    actual_df = queries.near_duplicate_components(spark, data_dir)
    assert_same_rows(actual_df, brute_force_clusters(sample_texts.items(), 2))
