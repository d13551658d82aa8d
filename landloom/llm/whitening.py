"""PCA whitening of embeddings, computed from exact integer moments.

Vectors are quantized to integers, so their sums and scatter matrix are exact and independent of
row order. Spark aggregates the moments over all distinct vectors, and ``spectrum`` computes the
principal components. The amount of data collected to the driver depends only on the dimensionality.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import covar_pop, floor, transform

from landloom.llm.batches import list_array
from landloom.llm.spectrum import leading_eigenpairs
from landloom.llm.vectors import filter_finite_vectors, to_matrix
from landloom.runtime import materialize_with_metric
from landloom.sources.releases import Release, require_latest_release, publish

# Digit width and batch size are chosen so that per-batch sums of products stay exact in float64.
_DIGIT_BITS, _ROWS_AT_ONCE = 16, 4096

# Tasks emit partial sums as limbs of this many bits, so the aggregated totals fit in a long.
_LIMB_BITS = 32

_DEVIATION_DIGITS = 38


class WhiteningModel(NamedTuple):
    """PCA whitening model fitted on ``n`` distinct quantized ``vectors``.

    ``sums`` holds the per-dimension sums as Python integers. Each row of ``components`` has its
    variance in ``variances`` and its explained variance ratio in ``explained``.
    """

    scale: float
    vectors: DataFrame
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(
    embeddings: DataFrame,
    n_components: int,
    scale: float = 256,
    max_dimensions: int = 1024,
) -> WhiteningModel:
    """Fit the top principal components of the distinct values of floor(``scale`` * vector).

    Null vectors and vectors with null or non-finite elements are dropped. Quantized values are
    clamped to the range of a long, and shorter vectors are zero-padded. IDs and other columns are
    ignored. Zero-variance components are omitted, so an empty table or a single distinct vector
    yields none. Components with equal variance form an arbitrary orthogonal basis of their span.
    Raises ``ValueError`` above ``max_dimensions``, which bounds the data sent to each task.
    """
    # Strip trailing zeros so that vectors that are equal after zero-padding are deduplicated.
    size_expr = "nvl(array_max(transform(embedding, (x, i) -> IF(x = 0, 0, i + 1))), 0)"
    trimmed = _quantize(embeddings, scale).selectExpr(
        f"slice(embedding, 1, {size_expr}) AS embedding"
    )
    distinct_df, n_dims = materialize_with_metric(
        trimmed.distinct(), "distinct-vectors", "nvl(max(size(embedding)), 0)"
    )
    if n_dims > max_dimensions:
        raise ValueError(
            f"the vectors have {n_dims} dimensions, more than {max_dimensions}"
        )
    moments = _moments(distinct_df, max(n_dims, 1))
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        embeddings.sparkSession, scatter, n_components
    )
    variances = eigenvalues / float(n) ** 2
    explained = eigenvalues / float(scatter.trace())
    return WhiteningModel(scale, distinct_df, n, sums, components, variances, explained)


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id, deviation, whitened`` for each row valid for :func:`fit`, regardless of ID.

    ``whitened`` holds the centred vector's projection onto each component, divided by that
    component's standard deviation. ``deviation`` is the exact squared distance from the mean times
    n ** 2, or null if it exceeds 38 digits. Duplicate rows are preserved.
    """
    return _project_vectors(_quantize(embeddings, model.scale), model)


def identity_error(model: WhiteningModel) -> float:
    """Return the max absolute difference between the whitened training covariance and identity."""
    whitened_df = _project_vectors(
        model.vectors.selectExpr("0L AS vec_id", "embedding"), model
    )
    covariance_df = (
        whitened_df.selectExpr("whitened", "posexplode(whitened) AS (i, one)")
        .selectExpr("i", "one", "posexplode(slice(whitened, 1, i + 1)) AS (j, other)")
        .groupBy("i", "j")
        .agg(covar_pop("one", "other").alias("covariance"))
    )
    return covariance_df.selectExpr(
        "nvl(max(abs(covariance - int(i = j))), 0d)"
    ).first()[0]


def write_whitening(model: WhiteningModel, output_dir: str) -> Release:
    """Publish the model and its training vectors so later jobs can reuse the same components."""
    schema = """scale double, n long, sums array<string>, components array<double>,
        variances array<double>, explained array<double>"""
    arrays = (
        arr.ravel().tolist()
        for arr in (model.components, model.variances, model.explained)
    )
    summary_row = float(model.scale), model.n, list(map(str, model.sums)), *arrays
    summary_df = model.vectors.sparkSession.createDataFrame([summary_row], schema)
    return publish(output_dir, {"vectors": model.vectors, "summary": summary_df})


def read_whitening(spark: SparkSession, model_dir: str) -> WhiteningModel:
    """Load the model from the latest release in ``model_dir``."""
    release = require_latest_release(spark, model_dir)
    scale, n, sum_strings, *arrays = release.read("summary").first()
    sums = np.array(list(map(int, sum_strings)), object)
    components, variances, explained = map(np.array, arrays)
    components = components.reshape(len(variances), len(sums))
    return WhiteningModel(
        scale, release.read("vectors"), n, sums, components, variances, explained
    )


def _quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    quantized_col = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return filter_finite_vectors(embeddings).withColumn("embedding", quantized_col)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(i, _ROWS_AT_ONCE) for i in range(0, len(batch), _ROWS_AT_ONCE)
        )


def _split_digits(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split values into base 2 ** ``bits`` digits, least significant first; the last is signed."""
    digits = []
    while values.min() < -(1 << bits) or values.max() >= 1 << bits:
        digits.append(values & (1 << bits) - 1)
        values = values >> bits
    return [*digits, values]


def _moments(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Prepend a 1 to each vector and return the exact sum of outer products as Python integers."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_dims + 1, n_dims + 1), object)
        for batch in _slice_batches(batches):
            rows = np.insert(to_matrix(batch["embedding"], n_dims), 0, 1, axis=1)
            digits = [
                digit.astype(np.float64) for digit in _split_digits(rows, _DIGIT_BITS)
            ]
            for (i, left), (j, right) in itertools.product(enumerate(digits), repeat=2):
                totals += (left.T @ right).astype(np.int64).astype(object) << (
                    i + j
                ) * _DIGIT_BITS
        for limb, values in enumerate(
            _split_digits(np.triu(totals).ravel(), _LIMB_BITS)
        ):
            cells = np.flatnonzero(values)
            columns = [cells, np.full(len(cells), limb), values[cells].astype(np.int64)]
            yield pa.record_batch(columns, ["cell", "limb", "value"])

    partial_sums_df = vectors.mapInArrow(
        compute_partial_moments, "cell long, limb long, value long"
    )
    limb_totals = partial_sums_df.groupBy("cell", "limb").sum("value").toArrow()
    cells, limbs, values = (column.to_numpy() for column in limb_totals.columns)
    upper = np.zeros((n_dims + 1, n_dims + 1), object)
    np.add.at(
        upper.reshape(-1),
        cells,
        values.astype(object) << limbs.astype(object) * _LIMB_BITS,
    )
    return upper + np.triu(upper, 1).T


def _project_vectors(quantized_df: DataFrame, model: WhiteningModel) -> DataFrame:
    n = max(model.n, 1)
    sums = model.sums
    weights = model.components.T / np.sqrt(model.variances)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows = to_matrix(batch["embedding"], len(sums))
            padded_sums = np.append(sums, np.zeros(rows.shape[1] - len(sums), object))
            # Subtract the integer part of the mean exactly, so only its fractional part is rounded.
            mean_floor = padded_sums // n
            rem = padded_sums % n
            max_offset = max(int(rows.max()), -int(rows.min())) + abs(mean_floor).max()
            dtype = (
                np.int64
                if max_offset * max(max_offset, n) * len(padded_sums) < 2**63
                else object
            )
            offsets = rows.astype(dtype) - mean_floor.astype(dtype)
            sum_sq = (offsets * offsets).sum(axis=1)
            cross_term = offsets @ rem.astype(dtype)
            deviations = (
                n * n * sum_sq.astype(object)
                - 2 * n * cross_term.astype(object)
                + rem @ rem
            )
            deviations[deviations >= 10**_DEVIATION_DIGITS] = None
            centred = offsets.astype(np.float64) - (rem / n).astype(np.float64)
            whitened = np.einsum("ij,jk->ik", centred[:, : len(sums)], weights)
            list_offsets = np.arange(len(batch) + 1) * whitened.shape[1]
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "deviation": pa.array(
                        deviations.tolist(), pa.decimal128(_DEVIATION_DIGITS)
                    ),
                    "whitened": list_array(whitened.ravel(), list_offsets),
                }
            )

    schema = (
        f"vec_id long, deviation decimal({_DEVIATION_DIGITS}), whitened array<double>"
    )
    return quantized_df.mapInArrow(project_batches, schema)
