"""Near-duplicate document clustering with MinHash LSH buckets and star-shaped candidate edges.

Exact duplicates are collapsed first. The smallest id in each bucket then becomes its *centre*, and
every other member is compared only with it, so a bucket of n yields n - 1 candidate pairs.

Two members may match each other without matching their centre. A bucket therefore stays unresolved
while its remaining members span several components, and its *strays*, the members outside its
largest component, become centres in later rounds. Two exact bounds prune those rounds. A new edge
can only use shingles that also occur in another component, which rules out documents that merely
share boilerplate. And the Hamming distance of two parity bitmaps is a lower bound on the symmetric
difference of their shingle sets, which filters out nearly all other pairs within the join.

Many documents with similarities just under the threshold land in the same buckets in every band
and never merge. They are rebucketed by their rarest shingles (prefix filtering), since any matching
pair must share one of those.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, first, least, lit, when

from landloom.llm.batches import slice_batches
from landloom.llm.minhash import (
    Banding,
    explode_shingles,
    symmetric_difference_lower_bound,
    parity_bitmaps,
    compute_signatures,
)
from landloom.llm.tables import select_ids_and_texts, deduplicate_by_id
from landloom.operators.graphs import connected_components
from landloom.runtime import (
    broadcast_if_small,
    join_lookup,
    materialize,
    materialize_with_metric,
    prefilter,
    materialize_and_clean_up,
)

# Initial comparison budget per unresolved bucket, and its growth factor per round. Ramping up lets
# a large bucket of similar members merge before most of them would be sampled as centres.
_FIRST_COMPARISONS, _GROWTH = 4_000_000, 16

# Large buckets are salted into tiles of about this many members for the join with their centres.
_TILE_MEMBERS = 128

_BITMAP_BITS_PER_SHINGLE = 4

# A bucket with more than _FEW_STRAYS strays is split if that saves comparisons. Assigning a
# document to one more bucket costs about as much as _COMPARISONS_PER_MOVE comparisons.
_FEW_STRAYS, _COMPARISONS_PER_MOVE = 32, 8

_MEMBER_COLUMNS = ["bucket", "doc_id", "component", "size", "n_shared"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingles are
    its distinct n-grams of ``shingle_words`` words, or one shingle of all its words if it is
    shorter. Two documents match if the Jaccard similarity of their full shingle sets is at least
    ``threshold``; a pair exactly at the threshold shares no bucket with a probability of about
    ``miss_rate``. Each component is labelled with its smallest id, and that document is ``kept``.

    Null texts and texts without words match nothing, and very long texts are hashed in chunks.
    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns
    are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    texts = select_ids_and_texts(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    )
    banding = Banding.for_threshold(threshold, miss_rate)

    def build_groups() -> DataFrame:
        signatures = materialize(
            compute_signatures(texts, shingle_words, banding), "signatures"
        )
        by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
        originals = by_digest.agg(
            F.min("doc_id").alias("original"), first("buckets").alias("buckets")
        )
        members = originals.selectExpr(
            "original AS doc_id", "explode(buckets) AS bucket"
        )
        labels = _find_components(
            members, texts, shingle_words, Fraction(str(threshold))
        )
        with_original = join_lookup(
            signatures.drop("buckets"), originals.drop("buckets"), "digest", "left"
        )
        return with_original.join(
            labels.toDF("original", "component"), "original", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, original, doc_id) AS component_id",
        )

    groups = materialize_and_clean_up(
        documents.sparkSession, build_groups, "near-duplicates"
    )
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns."""
    groups = near_duplicate_groups(documents, shingle_words, threshold)
    duplicates = groups.filter("NOT kept")[["doc_id"]]
    rows = deduplicate_by_id(documents, "doc_id", "text")
    return rows.join(
        broadcast_if_small(duplicates, duplicates.count()),
        rows["doc_id"] == duplicates["doc_id"],
        "anti",
    )


def _find_components(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, component`` for documents that match another one in a shared bucket."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), expr("count(*) n")
    )
    shared_buckets, n_buckets = _materialize_and_count(
        buckets.filter("n > 1").drop("n"), "buckets"
    )
    stars = prefilter(members, shared_buckets, n_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    stars = materialize(stars, "stars")
    candidate_ids, n_candidates = _materialize_and_count(
        stars.select("doc_id").distinct(), "involved"
    )
    texts = prefilter(texts, candidate_ids, n_candidates, "doc_id").join(
        candidate_ids, "doc_id"
    )
    texts = materialize(texts, "texts")

    def find_matches(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(pairs.distinct(), texts, shingle_words, threshold)

    star_pairs = stars.filter("doc_id != centre")
    edges = find_matches(star_pairs.select("centre", "doc_id")).selectExpr(
        "centre src", "doc_id dst"
    )
    labels = materialize(
        connected_components(edges).toDF("doc_id", "component"), "labels"
    )

    waiting = star_pairs.select("bucket", "doc_id")
    budget_factor = 1
    while True:
        labelled = waiting.join(labels, "doc_id", "left").selectExpr(
            "bucket", "doc_id", "coalesce(component, doc_id) AS component"
        )
        bucket_status = labelled.groupBy("bucket").agg(
            expr("min(component) < max(component) AS is_open")
        )
        waiting = join_lookup(
            labelled, bucket_status.filter("is_open"), "bucket", "left_semi"
        )
        waiting, n_waiting = _materialize_and_count(waiting, "open")
        if not n_waiting:
            return labels
        candidates = _filter_candidate_members(waiting, texts, shingle_words, threshold)
        flagged_members, (min_fraction, max_strays) = _sample_centres(
            candidates, budget_factor
        )
        if budget_factor == 1 and max_strays > _FEW_STRAYS:
            rebucketed = _split_skewed_buckets(
                flagged_members, texts, shingle_words, threshold
            )
            flagged_members, (min_fraction, max_strays) = _sample_centres(
                rebucketed, budget_factor
            )
        if not max_strays:
            return labels
        merged = connected_components(find_matches(_rays(flagged_members, threshold)))
        labels = materialize(_relabel(labels, merged), "labels")
        if min_fraction >= 1:
            return labels
        waiting = flagged_members.filter("share < 1 AND NOT is_centre").select(
            "bucket", "doc_id"
        )
        budget_factor *= _GROWTH


def _materialize_and_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    return materialize_with_metric(df, purpose, "count(*)")


def _meets_threshold(
    overlap: Column | int, size_sum: Column | int, threshold: Fraction
) -> Column | bool:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Filter ``centre, doc_id`` pairs by exact Jaccard similarity, using words, not hashes."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                )
            )

        def is_match(text: bytes, centre_text: bytes) -> bool:
            left = get_shingles(text)
            right = get_shingles(centre_text)
            return _meets_threshold(
                len(left & right), len(left) + len(right), threshold
            )

        for batch in slice_batches(slice_batches(batches), "centre_text"):
            match_mask = map(
                is_match, batch["text"].to_pylist(), batch["centre_text"].to_pylist()
            )
            yield batch.select(columns).filter(list(match_mask))

    columns = pairs.columns
    binary_texts = texts.selectExpr("doc_id", "binary(text) AS text")
    text_pairs = pairs.join(binary_texts, "doc_id").join(
        binary_texts.toDF("centre", "centre_text"), "centre"
    )
    return text_pairs.mapInArrow(verify_batches, pairs.schema)


def _filter_unresolved_buckets(
    members: DataFrame, may_be_smaller: Column | bool = True
) -> DataFrame:
    """Keep multi-component buckets in which some member could be the smaller side of a match.

    Each member row gains its bucket's ``n_members``, largest component (``main``) and number of
    members outside that component (``n_strays``).
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("n"), bool_or(lit(may_be_smaller)).alias("may_link")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        expr("sum(n) AS n_members"),
        expr("max(struct(n, component)).component AS main"),
        expr("IF(bool_or(may_link), sum(n) - max(n), 0) AS n_strays"),
    )
    return join_lookup(members, bucket_stats.filter("n_strays > 0"), "bucket")


def _filter_candidate_members(
    waiting: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Keep the members that could still match a document in another component.

    Adds ``size``, ``n_shared`` (shingles that also occur in other components) and ``bitmap``.
    """
    documents = texts.join(waiting.select("doc_id", "component").distinct(), "doc_id")
    shingles = explode_shingles(documents, shingle_words)
    shingle_stats = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    counts = (
        join_lookup(
            shingles.drop("component"),
            shingle_stats.filter("is_shared"),
            "shingle",
            "left",
        )
        .groupBy("doc_id")
        .agg(count("*").alias("size"), count("is_shared").alias("n_shared"))
    )
    size, n_shared = col("size"), col("n_shared")
    candidates = texts.join(
        counts.filter(_meets_threshold(n_shared, size + n_shared, threshold)), "doc_id"
    )
    candidates = materialize(
        parity_bitmaps(candidates, shingle_words, _BITMAP_BITS_PER_SHINGLE), "able"
    )
    return _filter_unresolved_buckets(
        waiting.join(candidates, "doc_id"),
        _meets_threshold(n_shared, 2 * size, threshold),
    )


def _sample_centres(
    members: DataFrame, budget_factor: int
) -> tuple[DataFrame, list[float]]:
    """Flag a sampled fraction (``share``) of each bucket's strays as centres.

    Also returns the minimum ``share`` and the maximum ``n_strays`` across buckets.
    """
    fraction_expr = f"{budget_factor} * greatest({_FIRST_COMPARISONS} / n_members, 1) / n_strays AS share"
    uniform_hash = f"pmod(xxhash64(doc_id, {budget_factor}), {2**32}) / {2**32}"
    flagged_members = members.selectExpr(
        "*", fraction_expr, f"component != main AND {uniform_hash} < share AS is_centre"
    )
    metric_expr = "array(nvl(min(share), 1), nvl(max(n_strays), 0))"
    return materialize_with_metric(flagged_members, "hopeful", metric_expr)


def _split_skewed_buckets(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Replace skewed buckets with those from :func:`_bucket_by_rare_shingles` where cheaper.

    A document is rebucketed once for all its bands, so its cost is amortized over its buckets.
    """
    skewed = members.filter(f"n_strays > {_FEW_STRAYS}")
    documents = skewed.groupBy("doc_id", "component", "size").agg(
        first("bitmap").alias("bitmap"), expr("count(*) AS n_buckets")
    )
    documents = materialize(documents, "crowded")
    skewed_texts = texts.join(documents.select("doc_id", "component", "size"), "doc_id")
    prefix_members = materialize(
        _bucket_by_rare_shingles(
            explode_shingles(skewed_texts, shingle_words), threshold
        ),
        "rare",
    )

    costs = prefix_members.groupBy("doc_id").agg(
        expr(f"sum(n_strays + {_COMPARISONS_PER_MOVE}) cost")
    )
    costs = costs.join(documents, "doc_id").selectExpr(
        "doc_id", "cost / n_buckets AS cost"
    )
    costs_by_bucket = skewed.join(costs, "doc_id", "left").groupBy("bucket")
    split_decisions = costs_by_bucket.agg(
        expr("nvl(sum(cost), 0) < sum(n_strays) AS is_replaced")
    )
    replaced_buckets = materialize(split_decisions.filter("is_replaced"), "replaced")
    to_rebucket = skewed.join(replaced_buckets, "bucket", "left_semi")
    rebucketed = _filter_unresolved_buckets(
        prefix_members.join(to_rebucket, "doc_id", "left_semi").select(_MEMBER_COLUMNS)
    )
    rebucketed = rebucketed.join(documents.select("doc_id", "bitmap"), "doc_id")
    return rebucketed.union(
        members.join(replaced_buckets, "bucket", "left_anti").select(rebucketed.columns)
    )


def _bucket_by_rare_shingles(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket documents by each shingle that could be the rarest one a matching pair shares.

    In ascending frequency order, the pair's whole overlap lies at or after that shingle, so
    ``n_shared`` counts only those shingles. Shingles with the same document set share one bucket.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        expr("count(*) AS frequency"),
        expr("min(component) < max(component) AS is_shared"),
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY frequency DESC, shingle DESC)"
    )
    ranked = join_lookup(shingles, shingle_stats.filter("is_shared"), "shingle")
    ranked = ranked.selectExpr(*shingles.columns, f"bigint({rank_expr}) AS n_shared")
    size, n_shared = col("size"), col("n_shared")
    prefix_shingles = materialize(
        ranked.filter(_meets_threshold(n_shared, size + n_shared, threshold)), "early"
    )

    # A hash collision between document sets only merges their buckets, so no match is lost.
    shingle_buckets = prefix_shingles.groupBy("shingle").agg(
        expr("bit_xor(xxhash64(doc_id)) AS bucket"),
        F.min(when(_meets_threshold(n_shared, 2 * size, threshold), size)).alias(
            "smaller_end"
        ),
    )
    bucketed = join_lookup(prefix_shingles, shingle_buckets, "shingle")
    bucketed = bucketed.filter(
        _meets_threshold(n_shared, size + col("smaller_end"), threshold)
    )
    members = bucketed.groupBy(_MEMBER_COLUMNS[:4]).agg(
        F.max("n_shared").alias("n_shared")
    )
    return _filter_unresolved_buckets(members)


def _rays(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair centres with bucket members in other components, pruning by both overlap bounds."""
    n_tiles = f"ceil(n_members / {_TILE_MEMBERS})"
    centres = members.filter("is_centre").selectExpr(
        "bucket",
        f"explode(sequence(0, {n_tiles} - 1)) AS tile",
        "struct(doc_id, component, size, n_shared) AS own",
        "bitmap AS own_bitmap",
    )
    salted = members.selectExpr("*", f"pmod(xxhash64(doc_id), {n_tiles}) AS tile")
    size_sum = expr("size + own.size")
    max_overlap = (
        size_sum - symmetric_difference_lower_bound("bitmap", "own_bitmap")
    ) / 2
    pairs = salted.join(centres, ["bucket", "tile"]).filter(
        expr("component != own.component AND (NOT is_centre OR own.doc_id < doc_id)")
        & _meets_threshold(least("n_shared", "own.n_shared"), size_sum, threshold)
        & _meets_threshold(max_overlap, size_sum, threshold)
    )
    return pairs.selectExpr(
        "own.doc_id AS centre", "doc_id", "own.component src", "component dst"
    )


def _relabel(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Update labels with ``merged``, a mapping of old to new component ids (both document ids)."""
    joined = labels.join(merged.toDF("component", "merged"), "component", "left")
    updated = joined.selectExpr(
        "doc_id", "coalesce(merged, component) AS component"
    ).union(merged)
    return updated.distinct()
