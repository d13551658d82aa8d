"""Exact Jaccard similarity join on word n-grams, using vertical partitioning.

N-grams are ordered globally by ascending frequency and partitioned into *fragments*, one per
doubling of the frequency. A *segment* is the part of a document that falls in one fragment. The
overlap of two documents is computed independently for each fragment and then summed per pair.
See Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017).

Four optimizations reduce the work without affecting the result:

- Deduplication: documents with identical sets form one *class*, represented by its smallest id.
- Early pruning: a class is dropped if a sample of its n-grams already contains too many that are
  unique to it.
- Run compression: n-grams that occur in exactly the same classes are adjacent in the ordering and
  collapse into one weighted *run*, so a passage takes one entry regardless of its length.
- Prefix filtering: similar sets must share a run early enough that the remaining n-grams can still
  reach the required overlap. Only classes sharing such a run become candidate pairs, so frequent
  passages generate no candidates.

N-grams are compared by 64-bit hashes with a secret key generated for each execution of the join.
Collisions cannot be crafted, and random collisions affect about one overlap in 2 ** 64 / n ** 2
for sets of size n.
"""

from __future__ import annotations

import hashlib
import itertools
import secrets
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, pmod, xxhash64

from landloom.llm.batches import sizes_to_offsets, list_array, slice_batches
from landloom.llm.hashing import shingle_sets
from landloom.llm.tables import select_ids_and_texts, deduplicate_by_id
from landloom.operators.graphs import symmetrize_edges, connected_components
from landloom.runtime import (
    broadcast_if_small,
    join_lookup,
    materialize,
    materialize_with_metric,
    prefilter,
    materialize_and_clean_up,
)

# The initial sample fraction, as a multiple of the fraction of n-grams a link may leave unmatched.
_SLICE_MARGIN = Fraction(7, 4)

# Posting lists up to this size are fully compared in a single pass.
_SMALL_POSTING_LIST_SIZE = 6

# The number of centres sampled from a posting list grows by this factor with each pass.
_GROWTH_FACTOR = 32

# Skew handling: a run's postings are joined to its centres in tiles of _TILE_HOLDERS rows, and a
# centre's candidate pairs are joined to its segments across at most _N_SALTS tasks.
_TILE_HOLDERS, _N_SALTS = 1024, 1024


class JaccardJoin(NamedTuple):
    """The result of a Jaccard join: class membership and pairs of similar classes.

    ``members`` has the columns ``doc_id, n_shingles, class_id``. ``links`` has the columns
    ``class_id, other_class_id, n_shared, similarity``, with the smaller id first.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> JaccardJoin:
    """Return class membership and all pairs of distinct sets with similarity >= ``threshold``.

    Texts are tokenized on ASCII whitespace, with ASCII letters lowercased. A document's set
    contains its distinct shingles of ``shingle_words`` words, or a single shingle of all its
    words if it is shorter.

    A text that is null or has no words forms its own class and has no links. Very long texts are
    hashed in chunks without truncation. Rows with a null id are dropped, and duplicate ids keep
    the lexicographically greatest text. Other columns are ignored, and empty input produces no
    rows. The threshold is inclusive.
    """
    min_jaccard = _validate_parameters(shingle_words, threshold)
    members, prefixes, segments = _build_classes_and_segments(
        documents, shingle_words, min_jaccard
    )
    postings = _with_run_stats(prefixes.withColumn("component", col("doc_id")))
    pairs = materialize(
        _generate_candidate_pairs(
            postings.withColumn("is_centre", lit(True)), min_jaccard
        ),
        "pairs",
    )
    links = _verify_pairs(pairs, segments, min_jaccard).selectExpr(
        "centre AS class_id",
        "doc_id AS other_class_id",
        "n_shared",
        "n_shared / (both_sizes - n_shared) AS similarity",
    )
    return JaccardJoin(members, links)


def count_links(join: JaccardJoin) -> DataFrame:
    """Return the join's members with ``n_links``, the number of documents linked to each.

    Exact duplicates are counted without generating their pairs. Documents with no words have no
    links, even to each other, and an empty join produces no rows.
    """
    sizes = join.members.groupBy(expr("class_id AS dst")).agg(expr("count(*) AS n"))
    edges = symmetrize_edges(
        join.links.selectExpr("class_id AS src", "other_class_id AS dst")
    )
    neighbour_sizes = join_lookup(edges, sizes, "dst").selectExpr(
        "src AS class_id", "n"
    )
    by_class = neighbour_sizes.union(sizes.selectExpr("dst", "n - 1")).groupBy(
        "class_id"
    )
    with_counts = _join_salted(
        join.members, by_class.agg(F.sum("n").alias("n_links")), "class_id"
    )
    return with_counts.select(*join.members.columns, "n_links")


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Label each document with its connected component in the :func:`jaccard_join` graph.

    Returns ``doc_id, n_shingles, component_id``, where ``component_id`` is the smallest id in the
    component. Edge cases are handled as in :func:`jaccard_join`. Pairs that are already connected
    are skipped, so a large cluster of near-duplicates costs about one comparison per member.
    """
    min_jaccard = _validate_parameters(shingle_words, threshold)

    def build_components() -> DataFrame:
        members, prefixes, segments = _build_classes_and_segments(
            documents, shingle_words, min_jaccard
        )
        labels = _find_components(prefixes, segments, min_jaccard).toDF(
            "class_id", "component"
        )
        labelled = _join_salted(members, labels, "class_id", how="left")
        return labelled.selectExpr(
            "doc_id", "n_shingles", "nvl(component, class_id) component_id"
        )

    return materialize_and_clean_up(
        documents.sparkSession, build_components, "jaccard-components"
    )


def _validate_parameters(shingle_words: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _materialize_and_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    return materialize_with_metric(df, purpose, "count(*)")


def _meets_threshold(overlap: str, size_sum: str, min_jaccard: Fraction) -> Column:
    """Build a predicate for whether two sets with this overlap and size sum meet the threshold."""
    union = f"({size_sum}) - ({overlap})"
    return expr(
        f"({overlap}) * {min_jaccard.denominator}L >= ({union}) * {min_jaccard.numerator}L"
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, key: str, *further: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed ``key`` and any ``further`` join keys, salting by ``doc_id``."""
    salted = df.withColumn("salt", pmod(xxhash64("doc_id"), lit(_N_SALTS)))
    replicated = lookup.join(salted.select(key, "salt").distinct(), key)
    return salted.join(replicated, [key, "salt", *further], how).drop("salt")


def _build_classes_and_segments(
    documents: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return class membership, plus the prefixes and segments of the candidate classes.

    A class's *prefix* consists of the runs early enough to be the first it shares with a similar
    class. Each prefix row includes the set's ``size`` and ``left``, the number of n-grams from
    that run onward.
    """
    texts = select_ids_and_texts(
        deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    )
    key = secrets.token_bytes(16)
    sample_fraction = min(_SLICE_MARGIN * (1 - min_jaccard), Fraction(1))
    samples = materialize(
        _hash_shingle_sets(texts, shingle_words, key, sample_fraction), "slices"
    )
    members, n_duplicates = materialize_with_metric(
        _assign_class_ids(samples), "members", "count_if(doc_id != class_id)"
    )
    duplicates = broadcast_if_small(
        members.filter("doc_id != class_id").select("doc_id"), n_duplicates
    )
    candidates = _filter_candidate_classes(
        samples.filter("n_shingles > 0").join(duplicates, "doc_id", "left_anti"),
        min_jaccard,
    )
    candidates, n_candidates = _materialize_and_count(candidates, "hopeful")

    texts = prefilter(texts, candidates, n_candidates, "doc_id")
    sets = _hash_shingle_sets(texts, shingle_words, key, Fraction(1))
    sets = materialize(
        sets.drop("digest").join(candidates, "doc_id", "left_semi"), "sets"
    )
    suffix_window = "PARTITION BY doc_id ORDER BY frequency DESC, gram DESC ROWS UNBOUNDED PRECEDING"
    runs = _find_shared_runs(sets).selectExpr(
        "*",
        f"sum(weight) OVER ({suffix_window}) AS left",
        "sum(weight) OVER (PARTITION BY doc_id) shared",
    )
    runs = materialize(
        runs.filter(_meets_threshold("shared", "size + shared", min_jaccard)), "runs"
    )

    prefixes = runs.filter(_meets_threshold("left", "size + left", min_jaccard))[
        "gram", "doc_id", "size", "left"
    ]
    min_sizes = prefixes.groupBy("gram").agg(F.min("size").alias("smallest"))
    prefixes = join_lookup(prefixes, min_sizes, "gram").filter(
        _meets_threshold("left", "size + smallest", min_jaccard)
    )
    segments = runs.groupBy("doc_id", expr("int(log2(frequency)) AS fragment")).agg(
        expr("map_from_entries(collect_list(struct(gram, weight))) AS segment")
    )
    return (
        members,
        materialize(prefixes.drop("smallest"), "heads"),
        materialize(segments, "segments"),
    )


def _hash_shingle_sets(
    texts: DataFrame, shingle_words: int, key: bytes, sample_fraction: Fraction
) -> DataFrame:
    """Compute the size, ``digest`` and sampled ``grams`` of each shingle set.

    The sample contains the hashes in the lowest ``sample_fraction`` of the hash space.
    """
    max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            grams, row_ids = shingle_sets(batch["text"], shingle_words, key)
            sizes = np.bincount(row_ids, minlength=len(batch))
            in_sample = grams <= max_hash
            sets = np.split(grams, sizes_to_offsets(sizes)[1:-1])
            offsets = sizes_to_offsets(
                np.bincount(row_ids[in_sample], minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.blake2b(hashes, digest_size=16).digest()
                        for hashes in sets
                    ],
                    "grams": list_array(grams[in_sample].view(np.int64), offsets),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, grams array<long>"
    return texts.mapInArrow(hash_sets, schema)


def _assign_class_ids(sets: DataFrame) -> DataFrame:
    classes = sets.filter("n_shingles > 0").groupBy("digest")
    classes = classes.agg(F.min("doc_id").alias("first"), expr("count(*) AS n")).filter(
        "n > 1"
    )
    joined = _join_salted(sets.drop("grams"), classes, "digest", how="left")
    return joined.selectExpr("doc_id", "n_shingles", "nvl(first, doc_id) AS class_id")


def _filter_candidate_classes(samples: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep classes that could meet the threshold if all but their unique sampled n-grams match."""
    by_gram = samples.selectExpr("doc_id", "explode(grams) AS gram").groupBy("gram")
    unique = by_gram.agg(F.min("doc_id").alias("doc_id"), expr("count(*) AS n")).filter(
        "n = 1"
    )
    with_counts = samples.join(unique.groupBy("doc_id").count(), "doc_id", "left")
    max_overlap = "n_shingles - nvl(count, 0)"
    return with_counts.filter(
        _meets_threshold(max_overlap, f"n_shingles + {max_overlap}", min_jaccard)
    ).select("doc_id")


def _find_shared_runs(sets: DataFrame) -> DataFrame:
    """Return each set's shared runs, keyed by smallest ``gram``, with weight and frequency."""
    postings = sets.selectExpr("doc_id", "n_shingles AS size", "explode(grams) AS gram")
    postings_hash = bit_xor(xxhash64(lit(secrets.randbits(63)), "doc_id")).alias(
        "holders"
    )
    runs = (
        postings.groupBy("gram")
        .agg(
            expr("count(*) AS frequency"), F.min("doc_id").alias("first"), postings_hash
        )
        .filter("frequency > 1")
        .groupBy("frequency", "first", "holders")
        .agg(F.min("gram").alias("gram"), expr("int(count(*)) AS weight"))
    )
    runs, n_runs = _materialize_and_count(
        runs.select("gram", "frequency", "weight"), "order"
    )
    return prefilter(postings, runs, n_runs, "gram").join(runs, "gram")


def _with_run_stats(postings: DataFrame) -> DataFrame:
    """Add per-run statistics to the postings, keeping only runs that span multiple components.

    Adds ``n_holders`` (posting list size), ``main`` (component with the most postings),
    ``n_strays`` (number of postings outside that component) and ``best`` (the class with the
    largest fraction of its set remaining).
    """
    component_stats = postings.groupBy("gram", "component").agg(
        expr("count(*) AS n"), expr("max(struct(left / size, doc_id)) AS best")
    )
    run_stats = component_stats.groupBy("gram").agg(
        expr("sum(n) AS n_holders"),
        expr("max(struct(n, component)).component AS main"),
        expr("sum(n) - max(n) AS n_strays"),
        expr("max(best).doc_id AS best"),
    )
    return join_lookup(postings, run_stats.filter("n_strays > 0"), "gram")


def _generate_candidate_pairs(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Pair each run's centres with postings in other components that pass the positional filter."""
    n_tiles = f"ceil(n_holders / {_TILE_HOLDERS})"
    centres = postings.filter("is_centre").selectExpr(
        "gram",
        f"explode(sequence(0, {n_tiles} - 1)) AS tile",
        "struct(doc_id, component, size, left) AS own",
    )
    tiled = postings.selectExpr("*", f"pmod(xxhash64(doc_id), {n_tiles}) AS tile")
    return (
        tiled.join(centres, ["gram", "tile"])
        .filter("component != own.component AND (NOT is_centre OR own.doc_id < doc_id)")
        .filter(
            _meets_threshold("least(left, own.left)", "size + own.size", min_jaccard)
        )
        .selectExpr("own.doc_id AS centre", "doc_id", "size + own.size AS both_sizes")
        .distinct()
    )


def partial_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each pair's ``overlap`` for every ``fragment`` in which both sides have a segment."""
    centre_segments = _join_salted(
        pairs, segments.toDF("centre", "fragment", "own_segment"), "centre"
    )
    shared = "map_zip_with(own_segment, segment, (gram, own, other) -> nvl2(own, nvl(other, 0), 0))"
    overlap = f"aggregate(map_values({shared}), 0L, (total, weight) -> total + weight) AS overlap"
    segment_pairs = centre_segments.join(segments, ["doc_id", "fragment"])
    return segment_pairs.selectExpr(*pairs.columns, "fragment", overlap)


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    by_pair = partial_overlaps(pairs, segments).groupBy(pairs.columns)
    overlaps = by_pair.agg(F.sum("overlap").alias("n_shared"))
    return overlaps.filter(_meets_threshold("n_shared", "both_sizes", min_jaccard))


def _find_components(
    prefixes: DataFrame, segments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return ``doc_id, component`` for the classes that have at least one link.

    Each pass selects centres for every run: its ``best`` class and a growing sample of the classes
    outside its main component. Centres are compared with the rest of the posting list and then
    removed from it. A run is finished once its postings belong to a single component, or all
    classes outside its main component have been used as centres.
    """
    labels = prefixes.selectExpr("doc_id", "doc_id AS component").limit(0)
    for n_passes in itertools.count():
        labelled = prefixes.join(labels, "doc_id", "left")
        postings = _with_run_stats(
            labelled.withColumn("component", expr("nvl(component, doc_id)"))
        )
        n_centres = _GROWTH_FACTOR**n_passes if n_passes else 0
        sample_fraction = (
            f"IF(n_holders <= {_SMALL_POSTING_LIST_SIZE}, 1, {n_centres} / n_strays)"
        )
        uniform_hash = f"pmod(xxhash64(doc_id, {n_passes}), {2**32}) / {2**32}"
        postings = postings.selectExpr(
            *prefixes.columns,
            "component",
            "n_holders",
            f"doc_id = best OR component != main AND {uniform_hash} < {sample_fraction} AS is_centre",
            f"{sample_fraction} < 1 AS stays_open",
        )
        postings, n_pending = materialize_with_metric(
            postings, "holders", "count_if(stays_open)"
        )
        pairs, n_pairs = _materialize_and_count(
            _generate_candidate_pairs(postings, min_jaccard), "pairs"
        )
        if n_pairs:
            edges = _verify_pairs(pairs, segments, min_jaccard).selectExpr(
                "centre AS src", "doc_id AS dst"
            )
            components = connected_components(edges.union(labels))
            labels = materialize(components.toDF("doc_id", "component"), "labels")
        if not n_pending:
            return labels
        prefixes = postings.filter("stays_open AND NOT is_centre").select(
            prefixes.columns
        )
