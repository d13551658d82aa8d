"""Score toxicity with a factorization machine over hashed term features.

Terms are words and short byte prefixes that approximate stems, hashed into a fixed number of
slots. The model learns pairwise interactions as well as individual weights, so an insult combined
with a mention of a group can raise the score even when neither does alone.

The model is sparse, and feature selection considers every slot in two stages. First, Spark counts
terms across all labelled documents to find those that are individually predictive. It then tests
every word pair in the high-error examples from an initial fit for interactions, and the model is
refitted with those terms added. Fitting uses a bounded sample; scoring runs on the executors and
covers the full text of every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from landloom.llm import factorization
from landloom.llm.batches import sizes_to_offsets, changes, list_array, slice_batches
from landloom.llm.factorization import SparseExamples, FactorizationMachine
from landloom.llm.hashing import (
    RollingHash,
    split_on_whitespace_and_punctuation,
    iter_text_chunks,
)
from landloom.llm.interactions import MIN_EXAMPLES, select_interaction_terms
from landloom.llm.tables import select_ids_and_texts
from landloom.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metric,
    repartition_for_parsing,
    tidying_up,
)

_SLOT_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)

# Smooths length normalization: a term's value is sqrt(count / (1 + n_words / _EXTRA_WORDS)).
_EXTRA_WORDS = 100

# Critical value of the G statistic at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_N_FREQUENT_TERMS = 256
_PENALTY = 0.05

# An example is high-error if its score differs from its label by more than this.
_ERROR_THRESHOLD = 0.2


class ToxicityModel(NamedTuple):
    """The selected hash slots and a factorization machine with features in the same order."""

    vocabulary: np.ndarray
    machine: FactorizationMachine


@tidying_up()
def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_factors: int = 4,
) -> ToxicityModel:
    """Train on documents with a ``toxic`` value of 0 or 1 in ``labels``, using only text features.

    Fitting uses at most ``max_examples`` documents, up to half from each class, sampled by id hash.
    Other labels and null ids are ignored. An id with conflicting labels is treated as toxic, and
    duplicate ids are sampled with their maximum text. Long texts are processed in chunks. If either
    class has no examples, as with empty input, all texts get the same score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    valid_labels, n_labels = materialize_with_metric(valid_labels, "labels", "count(*)")
    texts = select_ids_and_texts(documents)

    def join_texts(selected_labels: DataFrame, n_rows: int) -> DataFrame:
        return texts.join(broadcast_if_small(selected_labels, n_rows), "doc_id")

    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(*sort_keys)
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sample = join_texts(clean.union(toxic), max_examples).groupBy("doc_id", "toxic")
    sample = repartition_for_parsing(
        materialize(sample.agg(F.max("text").alias("text")), "examples")
    )
    g_by_slot = _select_features(join_texts(valid_labels, n_labels))
    model, high_errors = _fit(sample, g_by_slot, set(), n_factors)
    if n_factors and len(high_errors) >= MIN_EXAMPLES:
        hard_examples = sample.join(
            broadcast(sample.sparkSession.createDataFrame(high_errors)), "doc_id"
        )
        rows, words = _encode_sample(hard_examples.drop("toxic"), None)
        if interaction_slots := select_interaction_terms(
            sample.sparkSession, words, rows["error"].to_numpy()
        ):
            # Terms selected only for frequency have now been tested too and would just add noise.
            g_by_slot = {
                slot: g_stat
                for slot, g_stat in g_by_slot.items()
                if g_stat >= _SIGNIFICANCE_THRESHOLD
            }
            model, _ = _fit(sample, g_by_slot, interaction_slots, n_factors)
    return model


def _fit(
    sample: DataFrame,
    g_by_slot: Mapping[int, float],
    interaction_slots: set[int],
    n_factors: int,
) -> tuple[ToxicityModel, pa.Table]:
    """Fit on the given slots; return the model and ``doc_id, error`` for high-error examples."""
    vocabulary = np.array(sorted({*g_by_slot, *interaction_slots}), np.int64)
    g_stats = np.array(
        [
            np.inf if slot in interaction_slots else g_by_slot[slot]
            for slot in vocabulary
        ]
    )
    rows, examples = _encode_sample(sample, vocabulary)
    labels = rows["toxic"].to_numpy()
    fm = factorization.fit(
        examples, labels, _adaptive_lasso_penalties(g_stats, len(rows)), n_factors
    )
    errors = factorization.errors(fm, examples, labels)
    high_errors = pa.table({"doc_id": rows["doc_id"], "error": errors}).filter(
        abs(errors) > _ERROR_THRESHOLD
    )
    is_active = (fm.weights != 0) | fm.factors.any(axis=0)
    fm = FactorizationMachine(fm.bias, fm.weights[is_active], fm.factors[:, is_active])
    return ToxicityModel(vocabulary[is_active], fm), high_errors


def _encode_sample(
    sample: DataFrame, vocabulary: np.ndarray | None
) -> tuple[pa.Table, SparseExamples]:
    """Collect the sample in id order, vectorized over ``vocabulary``, or all words if None."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_index = None if vocabulary is None else _build_term_index(vocabulary)
        for batch in slice_batches(batches):
            bounds, terms, values = _build_examples(
                batch["text"], term_index, vocabulary is not None
            )
            lists = (
                list_array(flat, bounds)
                for flat in (terms.astype("i4"), values.astype("f4"))
            )
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *lists], columns
            )

    metadata = sample.drop("text")
    columns = [*metadata.columns, "terms", "values"]
    schema = f"{metadata.schema.toDDL()}, terms array<int>, values array<float>"
    rows = sample.mapInArrow(encode, schema).toArrow().sort_by("doc_id")
    terms, values = (rows[name].combine_chunks() for name in ("terms", "values"))
    bounds = sizes_to_offsets(terms.value_lengths().to_numpy())
    examples = SparseExamples(
        bounds, terms.flatten().to_numpy(), values.flatten().to_numpy()
    )
    return rows.select(metadata.columns), examples


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null text is treated as empty."""

    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        term_index = _build_term_index(model.vocabulary)
        for texts in text_batches:
            batches = slice_batches([pa.record_batch({"text": texts})])
            examples = (_build_examples(batch["text"], term_index) for batch in batches)
            yield pa.array(
                np.concatenate([[], *map(model.machine.probabilities, examples)])
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    score_udf = arrow_udf(score, "double").asNondeterministic()
    return score_udf(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def score_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Every row is scored regardless of its id. Existing columns with these names are overwritten.
    """
    scored = repartition_for_parsing(documents).withColumn(
        "score", toxicity_score(model, col("text"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return repartition_for_parsing(documents).filter(
        toxicity_score(model, col("text")) < threshold
    )


def _hash_terms(
    texts: pa.Array, with_stems: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's row index and hash slot, and each text's word count."""
    words = split_on_whitespace_and_punctuation(texts)
    hasher = RollingHash(words.data)
    sizes = words.ends - words.starts
    row_ids = [words.row]
    hashes = [hasher.of_ranges(words.starts, words.ends)]
    for n_bytes in _STEM_BYTES if with_stems else ():
        word_idx = np.flatnonzero(sizes > n_bytes)
        row_ids.append(words.row[word_idx])
        hashes.append(
            ~hasher.of_ranges(words.starts[word_idx], words.starts[word_idx] + n_bytes)
        )
    slots = np.concatenate(hashes) >> np.uint64(64 - _SLOT_BITS)
    return np.concatenate(row_ids), slots.view(np.int64), words.per_row


def _build_term_index(vocabulary: np.ndarray) -> np.ndarray:
    term_index = np.full(1 << _SLOT_BITS, -1, np.int32)
    term_index[vocabulary] = np.arange(len(vocabulary))
    return term_index


def _build_examples(
    texts: pa.Array, term_index: np.ndarray | None, with_stems: bool = True
) -> SparseExamples:
    """Build sparse vectors over the terms in ``term_index``, or over all hash slots if None."""
    keys = np.zeros(0, np.int64)
    counts = np.zeros(0)
    n_words = np.zeros(len(texts))
    for first_row, chunk in iter_text_chunks(texts):
        row_ids, terms, words_per_row = _hash_terms(chunk, with_stems)
        n_words[first_row : first_row + len(chunk)] += words_per_row
        terms = terms if term_index is None else term_index[terms]
        new_keys = np.sort(((row_ids + first_row) << _SLOT_BITS | terms)[terms >= 0])
        run_starts = np.flatnonzero(changes(new_keys))
        new_keys, new_counts = new_keys[run_starts], np.diff(
            run_starts, append=len(new_keys)
        )
        if len(keys):
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    row_ids, terms = np.divmod(keys, 1 << _SLOT_BITS)
    values = np.sqrt(counts / (1 + n_words / _EXTRA_WORDS)[row_ids])
    return SparseExamples(
        sizes_to_offsets(np.bincount(row_ids, minlength=len(texts))), terms, values
    )


def _select_features(labelled: DataFrame) -> dict[int, float]:
    """Return the G statistic for each slot that is significant or among the most frequent."""
    totals_slot = 1 << _SLOT_BITS

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((totals_slot + 1, 2), np.int32)
        for batch in slice_batches(batches):
            bounds, slots, _ = _build_examples(batch["text"], None)
            toxic = batch["toxic"].to_numpy()
            np.add.at(
                counts.reshape(-1),
                2 * slots + toxic.repeat(np.diff(bounds)),
                np.int32(1),
            )
            counts[totals_slot] += np.bincount(toxic, minlength=2)
        slots = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"slot": slots, "clean": counts[slots, 0], "toxic": counts[slots, 1]}
        )

    partial = labelled.mapInArrow(
        count_doc_frequencies, "slot long, clean int, toxic int"
    )
    counts = partial.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    counts, totals = materialize_with_metric(
        counts, "terms", "array(max(clean), max(toxic))"
    )
    n_clean, n_toxic = (total or 0 for total in totals)

    def entropy(*freqs: Column) -> Column:
        total_term, *class_terms = (
            n * log(greatest(n, lit(1))) for n in (sum(freqs), *freqs)
        )
        return total_term - sum(class_terms)

    clean, toxic = col("clean"), col("toxic")
    conditional_entropy = entropy(clean, toxic) + entropy(
        n_clean - clean, n_toxic - toxic
    )
    g_stat = 2 * (entropy(lit(n_clean), lit(n_toxic)) - conditional_entropy)
    terms = counts.filter(col("slot") < totals_slot).withColumn("evidence", g_stat)
    frequent = terms.orderBy(desc(clean + toxic), "slot").limit(_N_FREQUENT_TERMS)
    # Safe to collect: the result size is bounded by the number of hash slots.
    selected = (
        terms.filter(col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        .union(frequent)
        .toArrow()
    )
    return dict(zip(selected["slot"].to_pylist(), selected["evidence"].to_pylist()))


def _adaptive_lasso_penalties(g_stats: np.ndarray, n_examples: int) -> np.ndarray:
    """Return adaptive lasso penalties, which are larger for terms with a lower G statistic."""
    penalty_weights = _SIGNIFICANCE_THRESHOLD / np.maximum(
        g_stats, _SIGNIFICANCE_THRESHOLD
    )
    return _PENALTY * penalty_weights / np.sqrt(max(n_examples, 1))
