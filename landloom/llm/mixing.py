"""Mix sources to target weights by upsampling and downsampling documents with the DataFrame API.

:func:`source_sizes` aggregates the corpus, :func:`repetition_rates` converts weights to a sampling
rate per source, and :func:`resample_documents` applies those rates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from landloom.operators.ranking import number_rows
from landloom.runtime import broadcast_if_small, materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` (words or tokens per document) by source, returning ``source, source_size``.

    A null source forms its own group, null sizes count as 0, and rows are not deduplicated.
    """
    total = coalesce(F.sum(size), lit(0)).cast("long")
    return documents.groupBy("source").agg(total.alias("source_size"))


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float], default_weight: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column looked up by source name, falling back to ``default_weight``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weights[name])) for name in weights
    ]
    return sources.withColumn("weight", coalesce(*cases, lit(float(default_weight))))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by cycling ``weights`` over the sources in code point order, nulls last."""
    order = [col("source").asc_nulls_last()]
    numbered = number_rows(
        sources.select("source", "source_size"), order, "weight"
    ).rows
    index = ((col("weight") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    )


def repetition_rates(
    sources: DataFrame, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute ``source, source_size, target, rate`` from each ``source_size`` and ``weight``.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until none remains or all
    sources are capped. A source with zero size or no positive weight gets a target and rate of 0.
    """
    columns = ["source", "source_size", "greatest(double(weight), 0d) AS weight"]
    sources = materialize(sources.selectExpr(*columns), "sources")
    weight = col("weight")
    cap = col("source_size") * float(max_rate)

    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        totals = sources.agg(
            count_if(is_capped).alias("n_limited"),
            (
                fraction * F.sum("source_size") - F.sum(cap * is_capped.cast("int"))
            ).alias("left"),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_limited <= n_capped or not totals.weight:
            break
        size_per_weight = totals.left / totals.weight
        n_capped = totals.n_limited

    target = least(cap, weight * size_per_weight)
    rate = least(coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_rate))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def join_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join ``rates`` on ``source`` (null-safe), broadcasting it if small to avoid a shuffle."""
    rates = broadcast_if_small(
        rates.withColumnRenamed("source", "rated_source"), rates.count()
    )
    return df.join(rates, col("source").eqNullSafe(col("rated_source"))).drop(
        "rated_source"
    )


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

    Sampling uses a hash of ``seed``, ``doc_id`` and ``source``, so it is deterministic across
    reruns, task retries and duplicate rows. Copies preserve all input columns, including nulls
    and text of any length. Sources without a rate are dropped, and an empty input produces no
    rows.
    """
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "source"), 11) / float(
        2**53
    )
    df = documents.select(
        struct("*").alias("document"), "source", uniform.alias("draw")
    )
    with_rates = join_rates(df, rates.select("source", "rate"))
    n_copies = expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    copies = with_rates.select("document", explode(array_repeat(lit(True), n_copies)))
    return copies.select("document.*")
