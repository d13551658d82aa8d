"""Eigendecomposition of an integer scatter matrix using its characteristic polynomial.

Tasks compute the polynomial modulo different primes by Hessenberg reduction, and the Chinese
remainder theorem recovers its exact coefficients. A second stage processes components in parallel,
isolating each root by bisection and finding its eigenvector by inverse iteration. Rounding to
doubles happens only at the end, so tiny eigenvalues stay accurate alongside very large ones.
"""

from __future__ import annotations

import decimal
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Significant bits per root. Each inverse iteration adds about as many bits to the eigenvector.
ROOT_BITS = 160
_N_ITERATIONS = 3


def leading_eigenpairs(
    spark: SparkSession, scatter: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_components`` positive eigenvalues, descending, and their eigenvectors.

    ``scatter`` must be a positive semidefinite matrix of Python integers. Eigenvectors are
    unit-length rows, and those of a repeated eigenvalue are orthogonal. Each vector's
    largest-magnitude entry is positive.
    """
    polynomial = list(np.trim_zeros(characteristic_polynomial(spark, scatter), "f"))

    def compute_eigenpair(rank: int) -> list[float]:
        low, high = isolate_root(polynomial, rank)
        # A monic polynomial has no root with a 3 in its denominator, so the solve is not singular.
        return [
            float(high),
            *compute_eigenvector(scatter, high + (high - low) / 3, seed=rank),
        ]

    ranks = range(1, min(max_components, len(polynomial) - 1) + 1)
    eigenpairs = np.reshape(
        _parallel_map(spark, compute_eigenpair, ranks, "double"),
        (len(ranks), len(scatter) + 1),
    )
    values = eigenpairs[:, 0]
    vectors = eigenpairs[:, 1:]
    for value in set(values):
        if np.count_nonzero(mask := values == value) > 1:
            vectors[mask] = np.linalg.qr(vectors[mask].T)[0].T
    for vector in vectors:
        vector *= np.sign(max(vector, key=abs))
    return values, vectors


def _parallel_map(
    spark: SparkSession,
    func: Callable[[int], Sequence],
    inputs: Sequence[int],
    element_type: str,
) -> list[list]:
    """Apply ``func`` to each of ``inputs`` on the executors and collect the results in order."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for idx in (idx for batch in batches for idx in batch["id"].to_pylist()):
            yield pa.record_batch({"id": [idx], "result": [func(inputs[idx])]})

    n_partitions = max(min(len(inputs), spark.sparkContext.defaultParallelism), 1)
    indices = spark.range(0, len(inputs), 1, n_partitions)
    results = indices.mapInArrow(
        map_partition, f"id long, result array<{element_type}>"
    ).toArrow()
    return results.sort_by("id")["result"].to_pylist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(x I - scatter) in ascending order of degree."""
    # Each coefficient is a sum of principal minors, each bounded by the product of its diagonal.
    bound = math.prod(1 + entry for entry in scatter.diagonal())
    primes, modulus = [], 1
    candidates = _primes_below(math.isqrt(2**63 // (len(scatter) + 2)))
    while modulus <= 2 * bound:
        primes.append(next(candidates))
        modulus *= primes[-1]

    residues = _parallel_map(
        spark,
        lambda prime: characteristic_polynomial_mod(scatter, prime),
        primes,
        "long",
    )
    crt_basis = [
        modulus // prime * pow(modulus // prime, -1, prime) for prime in primes
    ]
    coefficients = np.array(crt_basis, object) @ np.array(residues, object)
    return [(value + modulus // 2) % modulus - modulus // 2 for value in coefficients]


def _primes_below(limit: int) -> Iterator[int]:
    divisors = np.arange(2, math.isqrt(limit) + 1)
    return (number for number in range(limit - 1, 1, -1) if (number % divisors).all())


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial modulo ``prime``.

    The square of ``prime`` times the matrix order must fit in a long.
    """
    h = (matrix % prime).astype(np.int64)
    order = len(matrix)
    for column in range(order - 2):
        pivot = column + 1
        trailing = slice(column + 2, None)
        if not len(nonzero_idx := np.flatnonzero(h[pivot:, column])):
            continue
        swap = [pivot, pivot + nonzero_idx[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[trailing, column] * pow(int(h[pivot, column]), -1, prime) % prime
        h[trailing, column:] = (
            h[trailing, column:] - np.outer(factors, h[pivot, column:])
        ) % prime
        h[:, pivot] = (h[:, pivot] + h[:, trailing] @ factors) % prime

    # Expand each leading Hessenberg block along its last column to reuse the smaller minors.
    minors = np.zeros((order + 1, order + 1), np.int64)
    subdiag_products = np.zeros(0, np.int64)
    minors[0, 0] = 1
    for k in range(order):
        subdiag_products = np.append(subdiag_products * h[k, k - 1] % prime, 1)
        weights = subdiag_products * h[: k + 1, k] % prime
        minors[k + 1] = (np.roll(minors[k], 1) - weights @ minors[: k + 1]) % prime
    return minors[order]


def isolate_root(polynomial: Sequence[int], rank: int) -> tuple[Fraction, Fraction]:
    """Return a tight ``(low, high]`` bracket on a root of a monic polynomial.

    All roots must be positive. ``rank`` counts from the largest root, with multiplicity.
    """
    low = Fraction(0)
    high = Fraction(1 << (-polynomial[-2]).bit_length())
    n_above_low, n_above_high = len(polynomial) - 1, 0
    while (high - low) * 2**ROOT_BITS > high:
        mid = (low + high) / 2
        coefficients = _taylor_coefficients(polynomial, mid)
        if n_above_low - n_above_high == 1:
            # With one root left in the bracket, the sign at the midpoint shows which half has it.
            n_above_mid = n_above_high + (next(coefficients) * (-1) ** n_above_high < 0)
        else:
            # Descartes' rule of signs is exact when all roots are real.
            signs = (value > 0 for value in coefficients if value)
            n_above_mid = sum(prev != curr for prev, curr in itertools.pairwise(signs))
        if n_above_mid >= rank:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return low, high


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the polynomial's value and derivatives at ``point``, in order."""
    numerator, denominator = point.as_integer_ratio()
    scaled = [value * denominator**n for n, value in enumerate(reversed(polynomial))]
    while scaled:
        scaled = list(
            itertools.accumulate(scaled, lambda acc, value: acc * numerator + value)
        )
        yield scaled.pop()


def compute_eigenvector(scatter: np.ndarray, shift: Fraction, seed: int) -> np.ndarray:
    """Return a unit eigenvector for the eigenvalue that ``shift`` closely approximates."""
    order = len(scatter)
    condition_bits = math.ceil(scatter.trace() / shift).bit_length()
    to_decimals = np.frompyfunc(decimal.Decimal, 1, 1)
    with decimal.localcontext(
        decimal.Context(prec=(2 * ROOT_BITS + condition_bits) // 3)
    ):
        lu = to_decimals(scatter)
        row_idx = np.arange(order)
        lu[row_idx, row_idx] -= decimal.Decimal(shift.numerator) / shift.denominator
        for n in range(order - 1):
            swap = [n, n + np.argmax(abs(lu[n:, n]))]
            lu[swap], row_idx[swap] = lu[swap[::-1]], row_idx[swap[::-1]]
            lu[n + 1 :, n] /= lu[n, n]
            lu[n + 1 :, n + 1 :] -= np.outer(lu[n + 1 :, n], lu[n, n + 1 :])

        vector = to_decimals(np.random.default_rng(seed).normal(size=order))
        for _ in range(_N_ITERATIONS):
            vector = vector[row_idx]
            for n in range(order):
                vector[n + 1 :] -= lu[n + 1 :, n] * vector[n]
            for n in reversed(range(order)):
                vector[n] /= lu[n, n]
                vector[:n] -= lu[:n, n] * vector[n]
            vector /= (vector @ vector).sqrt()
    return vector.astype(np.float64)
