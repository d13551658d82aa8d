"""Find missing elements: those the base tables reference but do not contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from landloom.model import (
    ELEMENT_KEY,
    ELEMENT_KINDS,
    MapTables,
    select_element_ids,
    filter_by_kind,
    union_all,
    union_with_table_name,
)
from landloom.operators.graphs import compute_transitive_closure
from landloom.operators.ranking import number_rows
from landloom.runtime import join_lookup

IDS_PER_REQUEST = 1000

_COUNT_COLUMNS = ("n_ways", "n_relations", "n_loaded")


def _get_loaded_ids(tables: MapTables) -> dict[str, DataFrame]:
    return {
        "node": tables.nodes.selectExpr("node_id AS osm_id"),
        "way": tables.way_nodes.selectExpr("way_id AS osm_id").distinct(),
        "relation": tables.members.selectExpr("rel_id AS osm_id").distinct(),
    }


def get_loaded_elements(tables: MapTables) -> DataFrame:
    """Return the distinct elements with a position, node or member. Tags alone do not count."""
    return union_with_table_name(_get_loaded_ids(tables), "osm_element")


def mark_loaded(elements: DataFrame, tables: MapTables, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each element is loaded."""
    loaded = get_loaded_elements(tables.only(elements)).selectExpr(
        "*", f"true AS {name}"
    )
    return elements.join(loaded, ELEMENT_KEY, "left").fillna(False, [name])


def get_stored_references(tables: MapTables) -> DataFrame:
    """Return every element reference with the ``way_id`` or ``rel_id`` of its parent."""
    way_references = tables.way_nodes.selectExpr(
        "'node' AS osm_element", "node_id AS osm_id", "way_id"
    )
    return way_references.unionByName(
        tables.members.select(*ELEMENT_KEY, "rel_id"), allowMissingColumns=True
    )


def missing_elements(tables: MapTables) -> DataFrame:
    """Return missing elements with counts of the distinct ways and relations referencing them."""
    references = get_stored_references(tables)
    dangling_references = (
        join_lookup(filter_by_kind(references, kind), ids, "osm_id", "left_anti")
        for kind, ids in _get_loaded_ids(tables).items()
    )
    return (
        union_all(dangling_references)
        .distinct()
        .groupBy(ELEMENT_KEY)
        .agg(count("way_id").alias("n_ways"), count("rel_id").alias("n_relations"))
    )


def reference_counts(tables: MapTables) -> DataFrame:
    """Return ``is_loaded`` and parent way and relation counts per loaded or referenced element."""
    return _to_reference_counts(_sum_count_deltas(_build_count_deltas(tables, 1)))


def not_loaded(counts: DataFrame) -> DataFrame:
    """Filter :func:`reference_counts` to missing elements, in the :func:`missing_elements` schema."""
    return counts.filter("NOT is_loaded").drop("is_loaded")


def count_changes(before: MapTables, after: MapTables) -> DataFrame:
    """Return each element's ``n_ways``, ``n_relations`` and ``n_loaded`` deltas, unless all are 0."""
    deltas = _sum_count_deltas(
        _build_count_deltas(before, -1).union(_build_count_deltas(after, 1))
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS))


def apply_count_changes(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated :func:`reference_counts` for the elements in :func:`count_changes`."""
    old_counts = counts.join(deltas, ELEMENT_KEY, "left_semi")
    old_counts = old_counts.withColumn("n_loaded", col("is_loaded").cast("long")).drop(
        "is_loaded"
    )
    return _to_reference_counts(_sum_count_deltas(old_counts.unionByName(deltas)))


def _build_count_deltas(tables: MapTables, sign: int) -> DataFrame:
    """Emit a delta of ``sign`` for each distinct reference and each loaded element."""
    references = get_stored_references(tables).distinct()
    delta_exprs = (
        f"nvl2({parent_column}, {sign}, 0)" for parent_column in ("way_id", "rel_id")
    )
    loaded = get_loaded_elements(tables).selectExpr(*ELEMENT_KEY, "0", "0", str(sign))
    return (
        references.selectExpr(*ELEMENT_KEY, *delta_exprs, "0")
        .union(loaded)
        .toDF(*ELEMENT_KEY, *_COUNT_COLUMNS)
    )


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(ELEMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _to_reference_counts(totals: DataFrame) -> DataFrame:
    positive_totals = totals.filter(f"{' + '.join(_COUNT_COLUMNS)} > 0")
    return positive_totals.withColumn("is_loaded", expr("n_loaded > 0")).drop(
        "n_loaded"
    )


def build_request_batches(missing: DataFrame, size: int = IDS_PER_REQUEST) -> DataFrame:
    """Batch the sorted ids of each element kind; ``done`` is the running id count out of ``total``."""
    numbered, _ = number_rows(missing.select(ELEMENT_KEY), ELEMENT_KEY, "serial")
    # Safe to broadcast: at most three rows, one per element kind.
    kind_stats = numbered.groupBy("osm_element").agg(
        F.min("serial").alias("first"), expr("count(*) AS total")
    )
    return (
        numbered.join(broadcast(kind_stats), "osm_element")
        .groupBy("osm_element", expr(f"(serial - first) DIV {int(size)} AS batch_no"))
        .agg(
            expr("sort_array(collect_list(osm_id)) AS ids"),
            expr("max(serial - first) + 1 AS done"),
            F.max("total").alias("total"),
        )
    )


def relation_completeness(tables: MapTables) -> DataFrame:
    """Count each relation's distinct members, missing members and ways with missing nodes."""
    members = tables.members.select("rel_id", *ELEMENT_KEY).distinct()
    way_status = (
        tables.way_nodes.join(
            select_element_ids(tables.members, "way", "way_id"), "way_id", "left_semi"
        )
        .join(tables.nodes.selectExpr("node_id", "true AS found"), "node_id", "left")
        .groupBy(expr("'way' AS osm_element"), expr("way_id AS osm_id"))
        .agg(expr("bool_or(found IS NULL) AS is_broken"))
    )
    non_way_status = (
        get_loaded_elements(tables)
        .filter("osm_element != 'way'")
        .selectExpr("*", "false")
    )
    return (
        members.join(way_status.union(non_way_status), ELEMENT_KEY, "left")
        .groupBy("rel_id")
        .agg(
            expr("count(*) AS n_members"),
            *(
                expr(
                    f"count_if(osm_element = '{kind}' AND is_broken IS NULL) AS missing_{kind}s"
                )
                for kind in ELEMENT_KINDS
            ),
            count_if("is_broken").alias("broken_ways"),
            expr("bool_and(is_broken IS FALSE) AS is_complete"),
        )
    )


def relation_descendants(members: DataFrame) -> DataFrame:
    """Return each relation's descendant relations with their minimum depth and load status."""
    edges = filter_by_kind(members, "relation").selectExpr(
        "rel_id AS src", "osm_id AS dst"
    )
    loaded = members.selectExpr("rel_id AS dst", "true AS found").distinct()
    return join_lookup(
        compute_transitive_closure(edges), loaded, "dst", "left"
    ).selectExpr(
        "src AS rel_id",
        "dst AS descendant_id",
        "depth",
        "found IS NOT NULL AS is_loaded",
    )
