"""Detect pairwise term interactions that explain a classifier's errors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from landloom.llm.batches import sizes_to_offsets, segment_ids, concat_ranges
from landloom.llm.factorization import SparseExamples

# Chi-squared critical value, reached by chance by about one pair in 500 million. The statistic
# cannot exceed the number of examples containing the first term, so rarer first terms are skipped.
MIN_EXAMPLES = _SIGNIFICANT = 36


def select_interaction_terms(
    spark: SparkSession, examples: SparseExamples, errors: np.ndarray
) -> set[int]:
    """Return the terms involved in significant pairwise interactions.

    Each candidate term is paired with the term that best predicts the error among the examples
    containing it. Every task receives all examples, which come from a bounded sample, and tests
    a subset of the candidates against all other terms.
    """
    slots, terms = np.unique(examples.terms, return_inverse=True)
    offsets, terms = examples.bounds, terms.astype(np.int32)
    candidates = np.flatnonzero(np.bincount(terms) >= MIN_EXAMPLES)

    def find_interactions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(offsets)
        posting_offsets = sizes_to_offsets(np.bincount(terms))
        postings = segment_ids(sizes)[np.argsort(terms, kind="stable")]
        for term in (
            candidates[index] for batch in batches for index in batch["id"].to_numpy()
        ):
            rows = postings[posting_offsets[term] : posting_offsets[term + 1]]
            centred = errors[rows] - errors[rows].mean()
            co_terms = terms[concat_ranges(offsets[rows], sizes[rows])]
            n_both = np.bincount(co_terms)
            sums = np.bincount(co_terms, centred.repeat(sizes[rows]))
            variances = centred.var() * n_both * (1 - n_both / len(rows))
            # Require a minimum group size, or outliers would make their rare terms look significant.
            n_minority = np.minimum(n_both, len(rows) - n_both)
            is_testable = (n_minority >= _SIGNIFICANT / 2) & (variances > 0)
            chi2 = np.divide(sums**2, variances, np.zeros(len(sums)), where=is_testable)
            if chi2.max() >= _SIGNIFICANT:
                yield pa.record_batch(
                    {"slot": slots[[term, chi2.argmax()]].astype(np.int64)}
                )

    selected = (
        spark.range(len(candidates))
        .mapInArrow(find_interactions, "slot long")
        .toArrow()
    )
    return set(selected["slot"].to_pylist())
