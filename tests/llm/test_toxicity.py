"""Tests for the toxicity classifier. All insults and group names used here are made up."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from landloom.llm import queries, toxicity
from landloom.llm.factorization import SparseExamples, FactorizationMachine
from landloom.llm.hashing import RollingHash
from landloom.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, plain

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_keywords(seed, keywords, n_words=25):
    words = [*generate_text(seed, n_words).split(), *keywords]
    random.Random(seed).shuffle(words)
    return " ".join(words)


def held_out_accuracy(spark, texts, labels, **options):
    df = documents(spark, enumerate(texts))
    n_train = len(texts) * 3 // 4
    model = toxicity.train(
        df, frame(spark, LABELS_SCHEMA, enumerate(labels[:n_train])), **options
    )
    scored = toxicity.score_documents(
        df.filter(col("doc_id") >= n_train), model
    ).collect()
    return np.mean([row.predicted == labels[row.doc_id] for row in scored])


def test_margins_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(2, 5)))
    dense = np.array([[0.5, 0, 1, 2, 0], [0, 0, 0, 0, 0], [0, 1, 0, 0.2, 1]])
    examples = SparseExamples(
        np.array([0, 3, 3, 6]), np.nonzero(dense)[1], dense[dense > 0]
    )
    labels = np.array([1, 0, 0])

    def log_loss(bias, weights, factors):
        interactions = np.einsum(
            "ri,ij,rj->r", dense, np.triu(factors.T @ factors, 1), dense
        )
        return np.log1p(
            np.exp((bias + dense @ weights + interactions) * (1 - 2 * labels))
        ).mean()

    likelihoods = abs(1 - labels - model.probabilities(examples))
    assert -np.log(likelihoods).mean() == pytest.approx(log_loss(*model))
    deltas = [1e-7 * rng.normal(size=np.shape(param)) for param in model]
    gradients = model.gradients(examples, labels, np.ones(3))
    loss_delta = log_loss(
        *(param + delta for param, delta in zip(model, deltas))
    ) - log_loss(*model)
    assert sum(np.sum(a * b) for a, b in zip(gradients, deltas)) == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_learns_interactions_that_linear_model_cannot(spark):
    # XOR labels: each of the two words is toxic with one group and harmless with the other.
    pairs = [divmod(n % 4, 2) for n in range(1200)]
    groups, words = ("zog", "yip"), ("wub", "qat")
    texts = [
        make_text_with_keywords(n, [groups[group], words[word]])
        for n, (group, word) in enumerate(pairs)
    ]
    labels = [int(group == word) for group, word in pairs]
    assert held_out_accuracy(spark, texts, labels) >= 0.97
    assert held_out_accuracy(spark, texts, labels, n_factors=0) <= 0.76


def test_learns_interactions_in_long_documents(spark):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rng = random.Random(0)
    prose_texts = pq.read_table(f"{dataset_dir}/documents.parquet")["text"].to_pylist()[
        :8000
    ]
    choices = [
        (rng.randrange(10), rng.randrange(2), rng.randrange(2)) for _ in prose_texts
    ]
    texts = [
        f"{'zy'[group]}{topic}g {text} {'wq'[word]}{topic}b"
        for text, (topic, group, word) in zip(prose_texts, choices)
    ]
    labels = [int(group == word) for _, group, word in choices]
    assert held_out_accuracy(spark, texts, labels) >= 0.9


def test_scores_match_naive_sum_of_linear_and_interaction_terms(spark):
    def hash_feature(term, is_stem):
        data = np.frombuffer(term, np.uint8)
        [term_hash] = RollingHash(data).of_ranges(np.array([0]), np.array([len(data)]))
        return int(~term_hash if is_stem else term_hash) >> 42

    def extract_features(text):
        words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
        stems = [
            hash_feature(word[:n], True)
            for word in words
            for n in (4, 5, 6, 7)
            if len(word) > n
        ]
        counts = Counter([*(hash_feature(word, False) for word in words), *stems])
        return {term: (n / (1 + len(words) / 100)) ** 0.5 for term, n in counts.items()}

    texts = [
        f"{generate_text(n, n)}, {generate_text(n, 2).upper()}!".replace("SS", "")
        for n in range(30)
    ]
    rng = np.random.default_rng(0)
    feature_ids = sorted(set().union(*map(extract_features, texts)))[::2]
    weights = rng.normal(0, 0.2, len(feature_ids))
    factors = rng.normal(0, 0.1, (3, len(feature_ids)))
    model = toxicity.ToxicityModel(
        np.array(feature_ids), FactorizationMachine(-0.5, weights, factors)
    )
    scored_df = toxicity.score_documents(documents(spark, enumerate(texts)), model)
    for text, score in scored_df.select("text", "score").collect():
        features = [
            (feature_ids.index(term), x)
            for term, x in extract_features(text).items()
            if term in feature_ids
        ]
        margin = -0.5 + sum(weights[i] * x for i, x in features)
        for (i, x), (j, y) in itertools.combinations(features, 2):
            margin += factors[:, i] @ factors[:, j] * x * y
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_learns_stems_from_bounded_sample(spark):
    labels = [int(n % 9 == 0) for n in range(2000)]
    texts = [
        make_text_with_keywords(n, [f"Grumb{n}!", f"“grumb{n}x”"] * labels[n])
        for n in range(2000)
    ]
    assert held_out_accuracy(spark, texts, labels, max_examples=200) >= 0.99


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    rows = [
        (n, make_text_with_keywords(n, ["grumb", "grumb"] * (n % 2)))
        for n in range(100, 300)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (None, 1),
        (100, None),
        (101, 0),
        (102, 7),
        (999, 1),
    ]
    model = toxicity.train(
        documents(spark, rows + rows[:9]), frame(spark, LABELS_SCHEMA, labels)
    )
    long_text = generate_text(0, 200_000)
    edge_cases = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x"), (20, long_text)]
    df = documents(spark, [*edge_cases, (21, long_text + " grumb" * 4000)])
    scores = dict(
        toxicity.score_documents(df, model).select("doc_id", "score").collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[None] == scores[4]
    non_toxic_df = toxicity.drop_toxic(df, model)
    assert sorted(plain(non_toxic_df), key=repr) == sorted(
        plain(documents(spark, edge_cases)), key=repr
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 0.25)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    df = documents(spark, [(1, "one text"), (2, None)])
    model = toxicity.train(df, frame(spark, LABELS_SCHEMA, labels))
    scored = toxicity.score_documents(df, model).collect()
    assert [row.score for row in scored] == pytest.approx([score, score])
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_query_meets_minimum_f1_on_held_out_documents(spark, scale, least):
    dataset_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    scored_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, dataset_dir, "labels"), "doc_id"
    ).collect()
    n_true_positives = sum(row.predicted * row.toxic for row in rows)
    assert (
        2 * n_true_positives / sum(row.predicted + row.toxic for row in rows) >= least
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", expr(f"IF({queries.IS_HOLDOUT}, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    results = (
        queries.toxicity_scores(spark, dataset_dir)
        for dataset_dir in (data_dir, str(tmp_path))
    )
    assert sorted(next(results).collect()) == sorted(next(results).collect())
