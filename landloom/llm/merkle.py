"""Merkle manifest for a corpus: a single root digest plus an inclusion proof per document.

A row's *leaf* is the SHA-256 of its fields. Each source's leaves are sorted by id and hashed in
groups of sixteen up to the source's *subroot*. The subroots are hashed the same way into the *root*.

Digests are hex-encoded, so each child fills exactly one block of its parent's SHA-256. During
verification, a parent caches the hash state preceding each child's slot. Recomputing its digest
with a replaced child resumes from that state and hashes only the replacement and the siblings to
its right.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2

from landloom.model import union_all
from landloom.operators.ranking import number_rows
from landloom.runtime import (
    arrow_batch_udf,
    join_lookup,
    materialize,
    materialize_with_metric,
    repartition_for_parsing,
)
from landloom.sources.releases import Release, require_latest_release, publish

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_ADDRESS_COLUMNS = ["tree", "position"]

# Id of the tree built over the subroots. Source trees are numbered from 0.
_TOP_TREE = -1

# Leaves are joined to their source's start offset in chunks of this size to avoid join skew.
_STRETCH = 1 << 20

_RUNS_AT_ONCE, _PARENTS_KEPT = 256, 64


class Manifest(NamedTuple):
    """The ``leaves`` and ``parents`` of a corpus, addressed by ``tree`` and ``position``.

    Each parent has a ``level``, a ``digest`` and its concatenated ``children``. All source trees
    are padded to ``source_height`` levels by promoting their top node, with null ``children``.
    """

    leaves: DataFrame
    parents: DataFrame
    root: str | None
    fields: Sequence[str]
    source_height: int
    height: int


class ParentNode:
    """An internal node that caches the hash state preceding each of its children."""

    def __init__(self, children: str) -> None:
        self._children = memoryview(children.encode())
        self._states = []
        state = hashlib.sha256()
        for start in range(0, len(children), _DIGEST_HEX_LENGTH):
            self._states.append(state.copy())
            state.update(self._children[start : start + _DIGEST_HEX_LENGTH])

    def digest_with(self, slot: int, replacement: str) -> str:
        """Return the node's digest with the child in ``slot`` replaced by ``replacement``."""
        state = self._states[slot].copy()
        state.update(replacement.encode())
        state.update(self._children[(slot + 1) * _DIGEST_HEX_LENGTH :])
        return state.hexdigest()


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>`` (``-`` if null)."""

    def encode_field(name: str) -> Column:
        value = col(f"`{name}`").cast("string")
        n_bytes = octet_length(value).cast("string")
        return coalesce(concat(n_bytes, lit(":"), value), lit("-"))

    return sha2(concat(*map(encode_field, fields)), 256)


def build_manifest(documents: DataFrame, fields: Sequence[str] = FIELDS) -> Manifest:
    """Hash every row before sorting, then build the Merkle trees level by level.

    Sources are sorted in byte order. Null sources and ids sort first, and ties are broken by leaf
    digest, so duplicate rows produce duplicate leaves. Null and empty fields hash differently,
    and text is never truncated. Columns not in ``fields`` are ignored.
    An empty input produces no leaves and a root of ``None``.
    """
    return _build_manifest_from_hashes(_hash_documents(documents, fields), fields)


def update_manifest(
    manifest: Manifest, changed: DataFrame, removed: DataFrame | None = None
) -> Manifest:
    """Apply upserts and deletes to a manifest without reading the unchanged documents.

    Leaves whose ``doc_id`` is in ``removed`` or ``changed`` are dropped (null-safe match), and
    each row of ``changed`` is added as a leaf. The result equals :func:`build_manifest` on the
    updated corpus, including edge cases, so an empty update does not change the root.
    Inserting a leaf shifts all later positions, so the parents are rebuilt from the leaves.
    """
    upserts = materialize(_hash_documents(changed, manifest.fields), "edited")
    stale_ids = upserts.selectExpr("doc_id AS gone")
    if removed is not None:
        stale_ids = stale_ids.union(removed.select(col("doc_id").cast("long")))
    is_stale = col("doc_id").eqNullSafe(col("gone"))
    unchanged = manifest.leaves.select(upserts.columns).join(
        stale_ids.distinct(), is_stale, "left_anti"
    )
    return _build_manifest_from_hashes(unchanged.union(upserts), manifest.fields)


def _build_manifest_from_hashes(hashed: DataFrame, fields: Sequence[str]) -> Manifest:
    hashed = materialize(hashed, "hashed")
    numbered, _ = number_rows(hashed, ["source", "doc_id", "leaf"], "serial")
    numbered = numbered.selectExpr(
        "*", "struct(source) own", f"serial DIV {_STRETCH} stretch"
    )
    chunks = numbered.groupBy("own", "stretch").agg(F.min("serial").alias("first"))
    chunks = materialize(chunks, "stretches")
    source_offsets = chunks.groupBy("own").agg(F.min("first").alias("first"))
    sources, n_sources = number_rows(source_offsets, ["first"], "rank")
    leaves = numbered.join(
        chunks.drop("first").join(sources, "own"), ["own", "stretch"]
    )
    leaves = leaves.selectExpr(
        *hashed.columns, "rank - 1 AS tree", "serial - first AS position"
    )
    leaves, max_position = materialize_with_metric(
        leaves, "leaves", "nvl(max(position), 0)"
    )

    source_height = _tree_height(max_position + 1)
    height = source_height + _tree_height(n_sources)
    nodes = leaves.withColumnRenamed("leaf", "digest")
    levels = []
    for level in range(1, height + 1):
        parents = _build_parent_level(nodes, level, source_height)
        nodes, max_digest = materialize_with_metric(parents, "level", "max(digest)")
        levels.append(nodes)
    return Manifest(
        leaves, union_all(levels), max_digest, fields, source_height, height
    )


def write_manifest(manifest: Manifest, output: str) -> Release:
    """Publish a manifest so that documents can be verified against it later."""
    leaves, parents, *metadata = manifest._replace(fields=list(manifest.fields))
    schema = "root string, fields array<string>, source_height int, height int"
    summary = leaves.sparkSession.createDataFrame([metadata], schema)
    return publish(output, {"leaves": leaves, "parents": parents, "summary": summary})


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the manifest from the latest release in ``folder``."""
    release = require_latest_release(spark, folder)
    leaves, parents, summary = map(release.read, ("leaves", "parents", "summary"))
    return Manifest(leaves, parents, *summary.first())


def verify(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify each document by recomputing the root along the proof path of its recorded leaf.

    Returns one row per leaf: ``doc_id, source, leaf, subroot, proof, presented, folded_root,
    verified``. The proof lists each step's ``slot`` and concatenated ``siblings``, leaf to root.
    ``presented`` is the digest of the row matching the leaf, falling back to the smallest digest
    among unrecorded rows with the same id (null-safe). If neither exists, no root is computed.
    Each remaining unrecorded row appears once with a null leaf. Both cases fail verification.
    Input rows are deduplicated, and other edge cases are handled as in :func:`build_manifest`.
    """
    claims, unmatched = _match_documents_to_leaves(manifest, documents)
    claim_sql = (
        f"struct(doc_id, source, leaf, presented, int(position % {FAN_OUT}) AS slot)"
    )
    groups = claims.groupBy(_parent_address(1, manifest.source_height))
    groups = _with_proof_paths(
        manifest, groups.agg(F.expr(f"collect_list({claim_sql}) AS claims"))
    )

    def step_sql(slot: str, children: str) -> str:
        siblings = f"overlay({children}, '', {slot} * {_DIGEST_HEX_LENGTH} + 1, {_DIGEST_HEX_LENGTH})"
        return f"named_struct('slot', {slot}, 'siblings', {siblings})"

    results = (
        groups.withColumn(
            "roots",
            _compute_roots("children", "path", "claims.slot", "claims.presented"),
        )
        .withColumn(
            "proof",
            F.expr(f"transform(path, up -> {step_sql('up.slot', 'up.children')})"),
        )
        .selectExpr("subroot", "children", "proof", "inline(arrays_zip(claims, roots))")
        .selectExpr(
            "claims.doc_id",
            "claims.source",
            "claims.leaf",
            "subroot",
            f"nvl2(children, array_prepend(proof, {step_sql('claims.slot', 'children')}), proof) proof",
            "claims.presented",
            "roots AS folded_root",
        )
    )
    root_matches = col("folded_root") == lit(manifest.root)
    return union_all([results, unmatched]).withColumn(
        "verified", coalesce(root_matches, lit(False))
    )


def _hash_documents(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    key_cols = col("doc_id").cast("long"), col("source").cast("string")
    return repartition_for_parsing(documents).select(
        *key_cols, leaf_digest(fields).alias("leaf")
    )


def _tree_height(n_nodes: int) -> int:
    """Return the number of levels needed to reduce ``n_nodes`` to one node (minimum 1)."""
    return 1 if n_nodes <= FAN_OUT else 1 + _tree_height(-(-n_nodes // FAN_OUT))


def _parent_address(level: int, source_height: int, prefix: str = "") -> list[Column]:
    """Return the address of a node's parent at ``level``. Subroots belong to the top tree."""
    exprs = "tree", f"position DIV {FAN_OUT}"
    if level == source_height:
        exprs = f"{_TOP_TREE}L", "tree"
    return [
        F.expr(expr).alias(prefix + name) for expr, name in zip(exprs, _ADDRESS_COLUMNS)
    ]


def _build_parent_level(nodes: DataFrame, level: int, source_height: int) -> DataFrame:
    children_sql = (
        "array_join(sort_array(collect_list(struct(position, digest))).digest, '')"
    )
    groups = nodes.groupBy(_parent_address(level, source_height)).agg(
        F.expr(f"{children_sql} AS children"), F.expr("max(position) = 0 AS is_lone")
    )
    return groups.selectExpr(
        f"{level} AS level",
        *_ADDRESS_COLUMNS,
        "IF(is_lone, children, sha2(children, 256)) AS digest",
        "IF(is_lone, NULL, children) AS children",
    )


def _match_documents_to_leaves(
    manifest: Manifest, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their ``presented`` digests, and the rows that match no leaf."""
    hashed = _hash_documents(documents, manifest.fields).toDF(
        "doc_id", "source", "presented"
    )
    hashed = hashed.distinct().selectExpr("presented AS leaf", "struct(*) AS offer")
    joined = materialize(manifest.leaves.join(hashed, "leaf", "full"), "offers")
    joined = joined.selectExpr(
        "*", "struct(nvl(doc_id, offer.doc_id) AS doc_id) AS name"
    )
    recorded = joined.filter("tree IS NOT NULL")
    unrecorded = joined.filter("tree IS NULL")
    matched = recorded.filter("offer IS NOT NULL")
    missing = recorded.filter("offer IS NULL")
    fallbacks = unrecorded.groupBy("name").agg(F.min("leaf").alias("presented"))
    changed = materialize(join_lookup(missing, fallbacks, "name", "left"), "changed")
    unmatched = unrecorded.select("offer.*").join(changed, "presented", "left_anti")
    return matched.withColumn("presented", col("leaf")).unionByName(changed), unmatched


def _with_proof_paths(manifest: Manifest, leaf_groups: DataFrame) -> DataFrame:
    """Add the parent's ``children``, ``subroot`` and ``path`` to each group of sibling leaves.

    Paths are propagated top-down, one level at a time, so a node joins only to its own children.
    """
    parents = None
    for level in range(manifest.height, 0, -1):
        nodes = manifest.parents.filter(col("level") == level)
        if level == 1:
            nodes = nodes.join(leaf_groups, _ADDRESS_COLUMNS)
        if parents is None:
            empty_path = (
                "CAST(array() AS array<struct<slot: int, children: string>>) AS path"
            )
            nodes = nodes.selectExpr("*", empty_path, "string(NULL) AS subroot")
        else:
            nodes = nodes.select(
                "*", *_parent_address(level + 1, manifest.source_height, "up_")
            )
            step_sql = f"named_struct('slot', int(position % {FAN_OUT}), 'children', up_children)"
            nodes = nodes.join(parents, ["up_tree", "up_position"]).withColumn(
                "path",
                F.expr(f"nvl2(up_children, array_prepend(path, {step_sql}), path)"),
            )
        if level == manifest.source_height:
            nodes = nodes.withColumn("subroot", col("digest"))
        renamed = (f"{name} AS up_{name}" for name in (*_ADDRESS_COLUMNS, "children"))
        parents = nodes.selectExpr(*renamed, "path", "subroot")
    return nodes.select("claims", "children", "subroot", "path")


@arrow_batch_udf("array<string>")
def _compute_roots(
    children: pa.Array, paths: pa.Array, slots: pa.Array, presented: pa.Array
) -> pa.Array:
    """Recompute the root from each presented digest in each group of sibling leaves."""
    # Adjacent groups share ancestors, so cache their hash states instead of recomputing them.
    get_parent = functools.lru_cache(_PARENTS_KEPT)(ParentNode)

    def compute_group(
        siblings: str | None, path: list[dict], slots: list[int], leaves: list[str]
    ) -> list[str]:
        ancestors = [(get_parent(step["children"]), step["slot"]) for step in path]

        def compute_root(slot: int, digest: str) -> str:
            for parent, child_slot in (
                [(get_parent(siblings), slot), *ancestors] if siblings else ancestors
            ):
                digest = parent.digest_with(child_slot, digest)
            return digest

        return [leaf and compute_root(slot, leaf) for slot, leaf in zip(slots, leaves)]

    def compute_chunk(start: int) -> pa.Array:
        columns = (children, paths, slots, presented)
        values = (column.slice(start, _RUNS_AT_ONCE).to_pylist() for column in columns)
        return pa.array(list(map(compute_group, *values)), pa.list_(pa.string()))

    return pa.concat_arrays(
        [compute_chunk(start) for start in range(0, len(paths) or 1, _RUNS_AT_ONCE)]
    )
