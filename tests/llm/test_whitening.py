import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.llm import queries, spectrum, whitening
from tests.llm.corpora import embeddings
from tests.support import plain

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1, None]),
    (92, [math.nan, 1]),
    (93, [1, -math.inf]),
]


def faddeev_leverrier_polynomial(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, product = [1], 0 * identity
    for k in range(1, len(matrix) + 1):
        product = matrix @ (product + coefficients[-1] * identity)
        coefficients.append(-product.trace() // k)
    return coefficients[::-1]


@settings(deadline=None)
@given(st.lists(st.integers(-2, 2), min_size=36, max_size=36), st.integers(1, 6))
def test_characteristic_polynomial_mod_handles_zero_pivots(entries, order):
    matrix = np.array(entries, object).reshape(6, 6)[:order, :order]
    for prime in (2, 3, 1_000_003):
        expected = [value % prime for value in faddeev_leverrier_polynomial(matrix)]
        assert (
            spectrum.characteristic_polynomial_mod(matrix, prime).tolist() == expected
        )


def test_characteristic_polynomial_is_exact_for_large_entries(spark):
    rows = np.random.default_rng(0).integers(-(2**62), 2**62, (9, 7)).astype(object)
    assert spectrum.characteristic_polynomial(
        spark, rows.T @ rows
    ) == faddeev_leverrier_polynomial(rows.T @ rows)


def test_isolate_root_handles_close_and_repeated_roots():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 3, 1]
    polynomial = faddeev_leverrier_polynomial(np.diag(np.array(roots, object)))
    for rank, root in enumerate(roots, 1):
        low, high = spectrum.isolate_root(polynomial, rank)
        assert low < root <= high and high - low < Fraction(root, 2**150)


def test_whitened_embeddings_match_dense_eigendecomposition(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    rows = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(np.int64)
    distinct = np.unique(rows, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (rows - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )

    result = queries.whitened_embeddings(spark, data_dir).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all()
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    deviations = ((len(distinct) * rows - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert (actual["deviation"].T == deviations).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-11)
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-5:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_fit_keeps_tied_components_orthogonal_and_drops_zero_variance_components(spark):
    axes = [[1], [-1, 0], [0, 1, 0, 0], [0, -1], [0, 0, 1], [0, 0, -1]]
    rows = [
        *enumerate(axes),
        (0, [1]),
        (None, [1.001, -0.0, 0, 0, 0]),
        *INVALID_VECTOR_ROWS,
    ]
    model = whitening.fit(embeddings(spark, rows), n_components=4)
    assert model.n == 6 and model.explained == pytest.approx([1 / 3] * 3)
    assert whitening.identity_error(model) < 1e-14
    whitened = plain(whitening.whiten(embeddings(spark, rows), model))
    assert sorted(str(row[0]) for row in whitened) == [
        "0",
        "0",
        "1",
        "2",
        "3",
        "4",
        "5",
        "None",
    ]
    for _, deviation, values in whitened:
        assert deviation == (6 * 256) ** 2 and math.hypot(*values) == pytest.approx(
            3**0.5
        )


def test_fit_resolves_tiny_and_huge_variances_far_from_origin(spark):
    corners = [
        [a * 2.0**50, 2.0**44 + b / 256, c]
        for a in (-1, 1)
        for b in (0, 1)
        for c in (0, 3)
    ]
    embeddings_df = embeddings(spark, enumerate(corners), "double")
    model = whitening.fit(embeddings_df, n_components=3)
    assert model.variances.tolist() == [2.0**116, 384.0**2, 0.25]
    assert whitening.identity_error(model) < 1e-14
    deviations = {
        row.deviation for row in whitening.whiten(embeddings_df, model).collect()
    }
    assert deviations == {64 * (2**116 + 384**2) + 16}
    [out_of_range_row] = whitening.whiten(
        embeddings(spark, [(1, [1e30, 0, 0, 7])]), model
    ).collect()
    assert out_of_range_row.deviation is None and out_of_range_row.whitened[0] == 32


@pytest.mark.parametrize(
    "rows", [[], [(1, []), *INVALID_VECTOR_ROWS], [(1, [2, 3]), (2, [2, 3])]]
)
def test_fit_returns_no_components_with_fewer_than_two_distinct_vectors(spark, rows):
    model = whitening.fit(embeddings(spark, rows), n_components=4)
    assert not len(model.components) and whitening.identity_error(model) == 0
    expected = [(row[0], 0, ()) for row in rows if row[0] < 90]
    assert sorted(plain(whitening.whiten(embeddings(spark, rows), model))) == expected


@pytest.mark.parametrize(
    "vectors",
    [[], [[2.0**54, n, n * n] for n in range(5)]],
    ids=["empty", "sums beyond a long"],
)
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, vectors):
    model = whitening.fit(
        embeddings(spark, enumerate(vectors), "double"), n_components=2
    )
    whitening.write_whitening(model, str(tmp_path))
    loaded_model = whitening.read_whitening(spark, str(tmp_path))
    new_df = embeddings(
        spark, [(1, [2.0**54, 0.5, -3]), (2, [2.0**54]), *INVALID_VECTOR_ROWS], "double"
    )
    expected, actual = (
        sorted(whitening.whiten(new_df, fitted).collect())
        for fitted in (model, loaded_model)
    )
    assert len(actual) == 2 and actual == expected
    assert (
        loaded_model.sums.tolist() == model.sums.tolist()
        and loaded_model.vectors.count() == len(vectors)
    )


def test_fit_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="3 dimensions"):
        whitening.fit(embeddings(spark, [(1, [1, 2, 3])]), 1, max_dimensions=2)
