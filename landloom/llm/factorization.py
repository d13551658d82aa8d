"""A second-order factorization machine for sparse examples with binary (0/1) labels.

Each term has a linear weight and a short vector of latent factors. The interaction between two
terms is the dot product of their factor vectors. See Rendle, "Factorization Machines" (2010).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from landloom.llm.batches import sizes_to_offsets, segment_ids, concat_ranges

_BATCH_ROWS = 256
_MIN_STEPS = 400
_EPOCHS = 5
_WEIGHT_STEP, _FACTOR_STEP = 1.0, 0.1
_FACTOR_INIT_SCALE = 0.02


class SparseExamples(NamedTuple):
    """Sparse rows in CSR format: the terms and values of row i start at offset ``bounds[i]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseExamples:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return SparseExamples(
            sizes_to_offsets(sizes), self.terms[indices], self.values[indices]
        )


class FactorizationMachine(NamedTuple):
    """Model parameters. ``factors`` has shape ``(n_factors, n_terms)``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: SparseExamples) -> np.ndarray:
        return self._forward(examples)[0]

    def _forward(self, examples: SparseExamples) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute probabilities and per-factor sums in time linear in the number of values."""
        offsets, terms, values = examples
        row_ids = segment_ids(np.diff(offsets))
        n_rows = len(offsets) - 1
        factor_sums = [
            np.bincount(row_ids, factor[terms] * values, n_rows)
            for factor in self.factors
        ]
        self_interaction = (self.factors**2).sum(axis=0)[terms] * values / 2
        logits = self.bias + np.bincount(
            row_ids, (self.weights[terms] - self_interaction) * values, n_rows
        )
        logits = logits + sum(total**2 for total in factor_sums) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums

    def gradients(
        self, examples: SparseExamples, labels: np.ndarray, sample_weights: np.ndarray
    ) -> FactorizationMachine:
        """Compute gradients of the mean log loss, scaling each example by its sample weight."""
        offsets, terms, values = examples
        probabilities, factor_sums = self._forward(examples)
        logit_grads = (probabilities - labels) * sample_weights / len(labels)
        row_ids = segment_ids(np.diff(offsets))
        n_terms = len(self.weights)
        entry_grads = logit_grads[row_ids] * values
        pair_grads = [
            np.bincount(terms, entry_grads * total[row_ids], n_terms)
            for total in factor_sums
        ]
        self_grads = self.factors * np.bincount(terms, entry_grads * values, n_terms)
        return FactorizationMachine(
            logit_grads.sum(),
            np.bincount(terms, entry_grads, n_terms),
            np.reshape(pair_grads, self_grads.shape) - self_grads,
        )


def fit(
    examples: SparseExamples, labels: np.ndarray, penalties: np.ndarray, n_factors: int
) -> FactorizationMachine:
    """Fit the model with mini-batch AdaGrad and balanced class weights. Training is deterministic.

    ``penalties`` holds each term's lasso penalty, applied to its weight and to the L2 norm of its
    factors, so uninformative terms shrink to zero. Factors overfit easily and use a lower learning
    rate, except for unpenalized terms, which are known to be relevant.
    """
    rng = np.random.default_rng(0)
    n_rows, n_terms = len(labels), len(penalties)
    if len(np.unique(labels)) < 2:
        prior = math.log((labels.sum() + 0.5) / (n_rows - labels.sum() + 0.5))
        return FactorizationMachine(
            prior, np.zeros(n_terms), np.zeros((n_factors, n_terms))
        )

    sample_weights = (n_rows / 2 / np.bincount(labels))[labels]
    factors = rng.normal(0, _FACTOR_INIT_SCALE, (n_factors, n_terms))
    model = FactorizationMachine(0.0, np.zeros(n_terms), factors)
    bias_accum = 1e-2
    weight_accum = 1e-3
    factor_accum = 1e-3
    base_factor_step = np.where(penalties > 0, _FACTOR_STEP, _WEIGHT_STEP)
    for _ in range(max(_MIN_STEPS, _EPOCHS * n_rows // _BATCH_ROWS)):
        rows = rng.choice(n_rows, min(_BATCH_ROWS, n_rows), replace=False)
        grads = model.gradients(examples.take(rows), labels[rows], sample_weights[rows])
        bias_accum += grads.bias**2
        weight_accum = weight_accum + grads.weights**2
        factor_accum = factor_accum + (grads.factors**2).sum(axis=0)
        weight_step = _WEIGHT_STEP / np.sqrt(weight_accum)
        factor_step = base_factor_step / np.sqrt(factor_accum)
        weights = model.weights - weight_step * grads.weights
        model = FactorizationMachine(
            model.bias - _WEIGHT_STEP * grads.bias / math.sqrt(bias_accum),
            _soft_threshold_columns(weights[None], weight_step * penalties)[0],
            _soft_threshold_columns(
                model.factors - factor_step * grads.factors, factor_step * penalties
            ),
        )
    return model


def errors(
    model: FactorizationMachine, examples: SparseExamples, labels: np.ndarray
) -> np.ndarray:
    """Return the residuals: each label minus its predicted probability."""
    batches = np.array_split(np.arange(len(labels)), len(labels) // _BATCH_ROWS + 1)
    return labels - np.concatenate(
        [model.probabilities(examples.take(batch)) for batch in batches]
    )


def _soft_threshold_columns(matrix: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each column's L2 norm by its threshold, clamping at zero."""
    norms = np.linalg.norm(matrix, axis=0)
    return matrix * (np.maximum(norms - thresholds, 0) / np.maximum(norms, 1e-300))
