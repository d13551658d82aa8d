import math

import duckdb
import numpy as np
import pytest

from landloom.llm import multi_index, queries, segment_search
from landloom.llm.segment_search import exact_top_k, quantize, segment_statistics
from landloom.llm.tables import read_corpus_table
from tests.llm.corpora import embeddings
from tests.support import assert_same_rows, plain

INVALID_VECTOR_ROWS = [
    (900, None),
    (910, [1.0, None]),
    (920, [math.nan, 1.0]),
    (930, [-math.inf]),
    (None, [1.0, 1.0]),
]


def product(one, other):
    return sum(x * y for x, y in zip(one, other))


def cosine(one, other):
    return product(one, other) / math.sqrt(product(one, one) * product(other, other))


def distance(one, other):
    return product(one, one) + product(other, other) - 2 * product(one, other)


def brute_force_top_k(rows, measure, every=10, k=5):
    sign, rows = 1 if measure is distance else -1, dict(rows)
    for query_id in (vec_id for vec_id in rows if vec_id % every == 0):
        scores = [
            (sign * measure(rows[query_id], rows[n]), n) for n in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, sign * score


def make_clustered_vectors(n_rows, n_dims, seed=0):
    """Generate vectors in a few tight clusters, with one third of the vectors identical."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, n_dims))[rng.integers(12, size=n_rows)]
    vectors = (centroids + 0.2 * rng.normal(size=(n_rows, n_dims))).astype(np.float32)
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


@pytest.mark.parametrize(
    "metric, measure", [*zip(segment_search.METRICS, (product, distance))]
)
@pytest.mark.parametrize("kind", ["int", "float"])
def test_exact_search_matches_brute_force(spark, metric, measure, kind):
    rows = [
        *make_clustered_vectors(400, 19),
        (500, [0.0] * 19),
        (510, []),
        (520, [3.0]),
        (530, [1.0] * 23),
    ]
    if kind == "int":
        rows = [(vec_id, [round(x) for x in vector]) for vec_id, vector in rows]
    df = embeddings(
        spark,
        [*rows, *rows[:20], *(INVALID_VECTOR_ROWS if kind == "float" else [])],
        kind,
    )
    actual_df = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), 5, metric, block_values=64 * 90
    )
    assert_same_rows(actual_df, brute_force_top_k(rows, measure))


def test_integer_scores_exceed_double_precision_and_overflow_only_if_returned(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 0])]
    rows += [(4, [2**32, -1]), (5, [-(2**62), 0]), (10, [0, 2**40])]
    df = embeddings(spark, rows, "long")
    actual_df = exact_top_k(df, df.filter("vec_id % 10 = 0"))
    assert sorted(plain(actual_df)) == list(brute_force_top_k(rows, product))
    with pytest.raises(Exception, match="score of 0 and 5 exceeds a long"):
        exact_top_k(df, df.filter("vec_id = 0"), k=6).collect()


def test_search_includes_quantized_vectors_of_any_magnitude(spark):
    rows = [
        (0, [1, 0]),
        (1, [2e7, 0]),
        (2, [0.5, -0.001]),
        (50, [0, 2e7]),
        (3, [0, 0, 2.0**100]),
    ]
    quantized_df = quantize(embeddings(spark, [*rows, *INVALID_VECTOR_ROWS[:4]]), 256)
    expected_vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    assert sorted(plain(quantized_df)) == sorted(expected_vectors)
    actual_df = exact_top_k(
        quantized_df, quantized_df.filter("vec_id % 50 = 0"), whole_numbers=True
    )
    assert sorted(plain(actual_df)) == list(
        brute_force_top_k(expected_vectors, product)
    )


def test_upper_bounds_tighten_per_level_and_prune_candidates():
    vectors = np.cumsum(np.random.default_rng(0).normal(size=(300, 50)), axis=1)
    levels = [segment_statistics(vectors, size) for size in (16, 4, 2)]
    bounds = [level @ level.T for level in levels]
    products = vectors @ vectors.T
    for looser, tighter in zip(bounds, [*bounds[1:], products]):
        assert (looser >= tighter - 1e-9).all() and (looser >= products).all()
    thresholds = np.broadcast_to(np.sort(products)[:, [-5]], products.shape)
    candidates = set(
        zip(*segment_search.filter_candidate_pairs(levels, levels, thresholds))
    )
    assert (
        set(zip(*np.nonzero(products >= thresholds))) <= candidates
        and len(candidates) < 0.03 * products.size
    )


def test_exact_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.top_inner_products(spark, data_dir), expected)


def test_nearest_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    first_dists = rng.random(9)
    second_dists = rng.random(9)
    sizes = rng.integers(3, size=81)
    by_distance = [
        cell
        for cell in np.argsort(np.add.outer(first_dists, second_dists), None)
        if sizes[cell]
    ]
    assert (
        multi_index.nearest_cells(first_dists, second_dists, sizes.tolist(), 1000)
        == by_distance
    )
    probed = multi_index.nearest_cells(first_dists, second_dists, sizes.tolist(), 20)
    assert (
        probed == by_distance[: len(probed)]
        and sizes[probed[:-1]].sum() < 20 <= sizes[probed].sum()
    )


def test_probing_all_cells_matches_brute_force(spark):
    rows = [*make_clustered_vectors(400, 19), (520, [3.0]), (530, [1.0] * 23)]
    df = embeddings(
        spark, [*rows, *rows[:20], *INVALID_VECTOR_ROWS, (940, [0.0, 0.0]), (950, [])]
    )
    index = multi_index.build_index(df, sample_rows=100)
    query_df = df.filter("vec_id % 10 = 0")
    assert index.cell_sizes.sum() == index.entries.count() == len(rows)
    expected = list(brute_force_top_k(rows, cosine))
    assert_same_rows(
        multi_index.search(index, query_df, len(rows), block_values=64 * 30), expected
    )
    assert_same_rows(
        multi_index.brute_force_search(index, query_df).drop("cell"), expected
    )


def test_clustered_vectors_need_few_candidates(spark):
    df = embeddings(
        spark, [row for row in make_clustered_vectors(6000, 16) if row[0] % 3]
    )
    index = multi_index.build_index(df)
    query_df = df.filter("vec_id % 10 = 0")
    n_candidates = multi_index.candidates_for_recall(
        index, query_df, sample_queries=100
    )
    ground_truth_df = multi_index.brute_force_search(index, query_df)
    assert n_candidates < 400
    assert (
        multi_index.recall(
            multi_index.search(index, query_df, n_candidates), ground_truth_df
        )
        >= 0.9
    )
    assert (
        multi_index.recall(multi_index.search(index, query_df, 1), ground_truth_df)
        < 0.9
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0, 2.0]), (1, [-1.0, -2.0])]]
)
def test_search_handles_fewer_than_k_rows(spark, rows):
    df = embeddings(spark, rows)
    index = multi_index.build_index(df)
    query_df = df.filter("vec_id % 10 = 0")
    actual_df = multi_index.search(
        index, query_df, multi_index.candidates_for_recall(index, query_df)
    )
    assert_same_rows(actual_df, brute_force_top_k(rows, cosine))
    assert_same_rows(exact_top_k(df, query_df), brute_force_top_k(rows, product))


def test_approximate_query_meets_recall_target_with_exact_scores(spark, data_dir):
    df = read_corpus_table(spark, data_dir, "embeddings")
    vectors = dict(df.select("vec_id", "embedding").collect())
    actual = plain(queries.approximate_neighbours(spark, data_dir))
    ground_truth = {row[::2] for row in brute_force_top_k(vectors, cosine, every=50)}
    assert len(actual) == len(ground_truth) and len(
        ground_truth & {row[::2] for row in actual}
    ) >= 0.9 * len(ground_truth)
    assert all(
        math.isclose(score, cosine(vectors[q], vectors[n])) for q, _, n, score in actual
    )
