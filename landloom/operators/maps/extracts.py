"""Extract a region, or a stored map's gaps (missing elements), from a much larger source.

Each step materializes the elements it finds, and the next one looks them up through
``lookup.ElementLookup``. An unindexed source table is still scanned for its tags and once for the
node lists of its ways. An indexed source has tables for both and needs no full scan.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from landloom.functions.geometry import bounds_intersect, segment_intersects_box
from landloom.model import (
    ELEMENT_KEY,
    Box,
    MapTables,
    Source,
    SourceIndex,
    TagFilter,
    filter_by_kind,
    source_elements,
)
from landloom.operators.graphs import shortest_distances
from landloom.operators.lookup import ElementLookup
from landloom.operators.maps.gaps import missing_elements
from landloom.operators.maps.indexing import (
    PARENT_AS_ELEMENT,
    filter_by_parent_kind,
    extract_node_positions,
    build_parent_rows,
)
from landloom.runtime import join_lookup, materialize
from landloom.sources.shards import AffectedShards, materialize_with_affected_shards
from landloom.sources.source_index import tag_key_predicate

# Why an element is included in an extract. If several stages apply, the first takes precedence.
STAGES = ("selected", "parent", "child", "backfilled")
_SELECTED, _PARENT, _CHILD, _BACKFILLED = range(len(STAGES))

# Nested relations are looked up level by level to this depth. Deeper nesting falls back to
# searching the graph of all relations, which takes one scan regardless of depth.
_LEVELS_BY_LOOKUP = 6


def fetch(source: Source, requested: DataFrame, how: str = "inner") -> DataFrame:
    """Join distinct ``requested`` elements to their deduplicated source rows.

    With ``how="left"``, elements missing from the source are kept with ``in_source`` set to false.
    """
    lookup = ElementLookup(requested)
    source_rows = lookup.found_in(source_elements(source)).dropDuplicates(ELEMENT_KEY)
    joined = lookup.rows.join(
        source_rows.selectExpr("*", "true AS in_source"), ELEMENT_KEY, how
    )
    return joined.fillna(False, ["in_source"])


def _explode_references(
    parents: DataFrame, kind: str, *extra_columns: str
) -> DataFrame:
    """Explode the references of the ways or relations in ``parents``, keeping ``extra_columns``."""
    if kind == "way":
        reference_exprs = ["'node' AS osm_element", "explode(refs) AS osm_id"]
    else:
        reference_exprs = [
            "inline(arrays_zip(members.kind, members.ref)) AS (osm_element, osm_id)"
        ]
    return filter_by_kind(parents, kind).selectExpr(*reference_exprs, *extra_columns)


def _children(
    table: DataFrame, parents: ElementLookup, kind: str, *extra_columns: str
) -> DataFrame:
    """Return the nodes and ways that ``parents`` of one kind reference, including duplicates."""
    parent_rows = parents.joined(parents.narrowed(table, [kind]))
    return _explode_references(parent_rows, kind, *extra_columns).filter(
        "osm_element != 'relation'"
    )


def with_children(source: Source, parents: DataFrame) -> DataFrame:
    """Return ``parents`` and their children, with the parent's other columns and ``is_child``.

    Children are a way's nodes, and a relation's nodes, ways and those ways' nodes, but not nested
    relations. The result may contain duplicates and children that are missing from the source.
    """
    elements = source_elements(source)
    extra_columns = parents.drop(*ELEMENT_KEY).columns
    expanded = parents.selectExpr(*ELEMENT_KEY, *extra_columns, "false AS is_child")
    for kind in ("relation", "way"):
        lookup = ElementLookup(expanded if kind == "relation" else expanded.distinct())
        expanded = lookup.rows.union(
            _children(elements, lookup, kind, *extra_columns, "true")
        )
    return expanded


def fetch_with_children(source: Source, requested: DataFrame) -> DataFrame:
    """Fetch the source rows of ``requested`` elements and their children, flagged ``is_child``."""
    grouped = with_children(source, requested.select(ELEMENT_KEY)).groupBy(ELEMENT_KEY)
    return fetch(source, grouped.agg(bool_and("is_child").alias("is_child"))).drop(
        "in_source"
    )


def _matches_tag_filter(tag_filter: TagFilter) -> Column:
    if tag_filter.value is None:
        return array_contains("tags.k", tag_filter.key)
    tag = struct(lit(tag_filter.key).alias("k"), lit(tag_filter.value).alias("v"))
    return array_contains("tags", tag)


def _with_matched_filters(
    elements: DataFrame, filters: Sequence[TagFilter], box: Box
) -> DataFrame:
    """Return each element's references and ``matched`` filters, dropping nodes outside ``box``."""
    labels = array(
        [
            when(_matches_tag_filter(tag_filter), str(tag_filter))
            for tag_filter in filters
        ]
    )
    matched = array_compact(labels.cast("array<string>")).alias("matched")
    in_box = col("lon").between(box.left, box.right) & col("lat").between(
        box.bottom, box.top
    )
    candidates = elements.filter(expr("osm_element != 'node'") | in_box)
    return candidates.select(*ELEMENT_KEY, "refs", "members", matched)


def _read_candidates(
    source: Source, filters: Sequence[TagFilter], box: Box
) -> DataFrame:
    """Return the candidate source rows for a selection, pruned by the index if there is one."""
    if not isinstance(source, SourceIndex):
        return source

    def matches_filter(tag_filter: TagFilter) -> Column:
        value_matches = tag_filter.value is None or col("tag_value") == tag_filter.value
        return tag_key_predicate(source.tags, tag_filter.key) & value_matches

    any_match = functools.reduce(operator.or_, map(matches_filter, filters), lit(False))
    candidates = source.tags.filter(any_match & bounds_intersect(box))
    return ElementLookup(candidates.select(ELEMENT_KEY)).found_in(source.elements)


def build_way_segments(vertices: DataFrame, positions: DataFrame) -> DataFrame:
    """Build segments from ``a`` to ``b`` for each ``owner``; the first has zero length.

    ``vertices`` holds nodes with their ``owner`` and ``pos``. Those without a position are dropped.
    """
    previous_point_sql = "lag(b) OVER (PARTITION BY owner ORDER BY pos)"
    points = vertices.join(positions, ELEMENT_KEY).selectExpr(
        "owner", "pos", "struct(x, y) AS b"
    )
    return points.selectExpr("owner.*", f"coalesce({previous_point_sql}, b) AS a", "b")


def explode_way_vertices(ways: DataFrame) -> DataFrame:
    """Explode ways into the vertex rows that :func:`build_way_segments` expects."""
    vertex_exprs = ["'node' AS osm_element", "posexplode(refs) AS (pos, osm_id)"]
    return filter_by_kind(ways, "way").selectExpr(
        "struct(osm_element, osm_id) AS owner", *vertex_exprs
    )


def _filter_intersecting(elements: DataFrame, tagged: DataFrame, box: Box) -> DataFrame:
    """Keep the ``tagged`` elements that intersect ``box``. Nodes must already lie inside it."""
    matching = tagged.filter("size(matched) > 0")
    members = ElementLookup(_explode_references(matching, "relation"))
    way_columns = [*ELEMENT_KEY, "refs"]
    ways = filter_by_kind(matching, "way")[way_columns].union(
        members.found_in(elements, ["way"])[way_columns]
    )
    # Treat a member node as a way with a single vertex.
    member_nodes = filter_by_kind(members.rows, "node").selectExpr(
        "struct(*)", "osm_element", "0", "osm_id"
    )
    vertices = ElementLookup(
        explode_way_vertices(ways.dropDuplicates(ELEMENT_KEY)).union(member_nodes)
    )
    positions = extract_node_positions(
        vertices.found_in(elements, ["node"])
    ).dropDuplicates(ELEMENT_KEY)
    box_segments = build_way_segments(vertices.rows, positions).filter(
        segment_intersects_box(box)
    )

    per_filter = matching.withColumn("tag_filter", explode("matched"))
    match_key_sql = "struct(tag_filter, osm_element, osm_id) AS whole"
    parts = filter_by_kind(per_filter, "way").selectExpr(*ELEMENT_KEY, match_key_sql)
    parts = parts.union(_explode_references(per_filter, "relation", match_key_sql))
    intersecting = parts.join(
        box_segments.select(ELEMENT_KEY).distinct(), ELEMENT_KEY
    ).select("whole.*")
    return intersecting.union(
        filter_by_kind(per_filter, "node").select("tag_filter", *ELEMENT_KEY)
    ).distinct()


def select_in_box(source: Source, filters: Sequence[TagFilter], box: Box) -> DataFrame:
    """Return ``tag_filter`` and the element key for each filter match that intersects ``box``.

    A way intersects if a node or segment does, and a relation if a direct node or way member does.
    """
    tagged = _with_matched_filters(
        _read_candidates(source, filters, box), filters, box
    ).filter("size(matched) > 0")
    return _filter_intersecting(
        source_elements(source), materialize(tagged, "tagged"), box
    )


class _ReferenceLookup(NamedTuple):
    """Tables used to look up relation members and parent elements for an extract."""

    relations: DataFrame
    parents: DataFrame
    is_indexed: bool

    def members_of(self, lookup: ElementLookup, *extra_columns: str) -> DataFrame:
        relations = self._for(lookup, self.relations, ["relation"])
        return _explode_references(lookup.joined(relations), "relation", *extra_columns)

    def users_of(self, children: ElementLookup, kind: str) -> DataFrame:
        """Return the parent ways or relations of the given nodes and ways, with ``tag_filter``."""
        references = filter_by_parent_kind(self.parents, kind)
        references = self._for(
            children, references, ["node"] if kind == "way" else ["node", "way"]
        )
        return (
            children.joined(references)
            .selectExpr(*PARENT_AS_ELEMENT, "tag_filter")
            .distinct()
        )

    def _for(
        self, lookup: ElementLookup, table: DataFrame, kinds: Sequence[str]
    ) -> DataFrame:
        return lookup.narrowed(table, kinds) if self.is_indexed else table


def region(
    source: Source, filters: Sequence[TagFilter], box: Box, backfill: bool = False
) -> DataFrame:
    """Return the elements from :func:`select_in_box`, their parents, and those parents' children.

    Each element appears once, with its ``stage`` and the sorted ``filters`` that led to it. Some
    may be missing from the source. ``backfill`` also runs one round of gap filling on that set.
    """
    tagged = _with_matched_filters(_read_candidates(source, filters, box), filters, box)
    tagged = materialize(
        tagged.filter("size(matched) > 0 OR osm_element = 'relation'"), "tagged"
    )
    if isinstance(source, SourceIndex):
        references = _ReferenceLookup(source.elements, source.parents, is_indexed=True)
    else:
        # Relations are few and read often, so the tag scan materialized all of them.
        references = _ReferenceLookup(
            tagged, build_parent_rows(source, tagged), is_indexed=False
        )

    selected = _filter_intersecting(source_elements(source), tagged, box)
    included = ElementLookup(
        selected.selectExpr(*ELEMENT_KEY, "tag_filter", f"{_SELECTED} AS stage")
    )
    for kind in ("way", "relation"):
        included = ElementLookup(
            included.rows.union(
                references.users_of(included, kind).selectExpr("*", f"{_PARENT}")
            )
        )

    # A parent's nodes and ways are its children. Every other referenced element is a gap.
    is_child = f"stage = {_PARENT} AND osm_element != 'relation'"
    referenced = references.members_of(included, "tag_filter", "stage").union(
        filter_by_kind(included.rows, "way")
    )
    referenced = referenced.filter(expr(is_child) | backfill).selectExpr(
        *ELEMENT_KEY,
        f"IF({is_child}, tag_filter, NULL) AS tag_filter",
        f"IF({is_child}, {_CHILD}, {_BACKFILLED}) AS stage",
    )
    if backfill:
        gaps = ElementLookup(referenced)
        members = references.members_of(gaps, "tag_filter", "stage")
        referenced = gaps.rows.union(members.filter("osm_element != 'relation'"))
    referenced_lookup = ElementLookup(referenced.distinct())
    nodes = _children(
        source_elements(source), referenced_lookup, "way", "tag_filter", "stage"
    )
    return (
        included.rows.union(referenced_lookup.rows)
        .union(nodes)
        .groupBy(ELEMENT_KEY)
        .agg(
            expr(f"array{STAGES}[min(stage)] AS stage"),
            expr("sort_array(collect_set(tag_filter)) AS filters"),
        )
    )


def backfill(
    source: Source,
    tables: MapTables,
    until_complete: bool = False,
    gaps: DataFrame | None = None,
    get_shard_tables: Callable[[AffectedShards], MapTables] | None = None,
) -> DataFrame:
    """Return the gaps of ``tables`` and their children, left-joined to their source rows.

    ``is_gap`` distinguishes gaps from children, and ``in_source`` marks the fetched rows. With
    ``until_complete``, gaps introduced by fetched elements are filled recursively, and ``round_no``
    is the round in which an element appears. Pass precomputed ``gaps`` to skip gap detection.

    Only a child relation can lead to further elements. The rounds are therefore computed on the
    small graph of relations, and ways and nodes are read once regardless of depth. For a sharded
    source, only the traversed relations are read, and ``get_shard_tables`` can prune the map to
    the shards that would contain them.
    """
    gaps = missing_elements(tables) if gaps is None else gaps
    gaps = gaps.selectExpr(*ELEMENT_KEY, "1 AS round_no")
    if until_complete:
        gaps = materialize(gaps, "gaps")
        elements = source_elements(source)
        nested_gaps = None
        if "shard" in elements.columns:
            nested_gaps = _find_nested_gaps_by_level(
                elements, get_shard_tables or (lambda _: tables), gaps
            )
        gaps = gaps.union(
            _find_nested_gaps(elements, tables, gaps)
            if nested_gaps is None
            else nested_gaps
        )
    requested = (
        with_children(source, gaps)
        .groupBy(ELEMENT_KEY)
        .agg(
            F.min("round_no").alias("round_no"), expr("bool_or(NOT is_child) AS is_gap")
        )
    )
    # A child missing from the source becomes a gap one round after its parent.
    round_no = expr("round_no + int(NOT is_gap AND NOT in_source)")
    return fetch(source, requested, "left").withColumn("round_no", round_no)


def _find_nested_gaps_by_level(
    source: DataFrame,
    get_shard_tables: Callable[[AffectedShards], MapTables],
    gaps: DataFrame,
) -> DataFrame | None:
    """Like :func:`_find_nested_gaps`, with one lookup per level. Return ``None`` if too deep."""
    frontier = ElementLookup(filter_by_kind(gaps, "relation"))
    visited = frontier.rows
    for round_no in range(2, 2 + _LEVELS_BY_LOOKUP):
        children = filter_by_kind(
            _explode_references(frontier.found_in(source, ["relation"]), "relation"),
            "relation",
        )
        unvisited = children.distinct().join(visited, ELEMENT_KEY, "left_anti")
        unvisited, affected_shards = materialize_with_affected_shards(
            unvisited, "nested"
        )
        if not affected_shards["relation"]:
            return visited.filter("round_no > 1")
        loaded = (
            get_shard_tables(affected_shards)
            .members.selectExpr("rel_id AS osm_id")
            .distinct()
        )
        new_gaps = unvisited.join(loaded, "osm_id", "left_anti")
        frontier = ElementLookup(
            new_gaps.selectExpr(*ELEMENT_KEY, f"{round_no} AS round_no")
        )
        visited = visited.union(frontier.rows)
    return None


def _find_nested_gaps(
    source: DataFrame, tables: MapTables, gaps: DataFrame
) -> DataFrame:
    """Return the relations that become gaps after the first round, with their ``round_no``."""
    children = filter_by_kind(
        _explode_references(source, "relation", "osm_id AS src"), "relation"
    )
    loaded = tables.members.selectExpr("rel_id AS osm_id").distinct()
    edges = (
        join_lookup(children, loaded, "osm_id", "left_anti")
        .selectExpr("src", "osm_id AS dst", "1d AS length")
        .distinct()
    )
    origins = filter_by_kind(gaps, "relation").selectExpr("osm_id AS vertex")
    return (
        shortest_distances(edges, origins)
        .filter("distance > 0")
        .selectExpr(
            "'relation' osm_element",
            "vertex AS osm_id",
            "int(distance) + 1 AS round_no",
        )
    )


def find_gaps(elements: DataFrame) -> DataFrame:
    """Compute ``gaps.missing_elements`` for the base tables of ``elements`` in a single shuffle."""
    is_loaded = "osm_element = 'node' OR size(refs) > 0 OR size(members) > 0"
    loaded = elements.filter(is_loaded).selectExpr(
        *ELEMENT_KEY, "string(NULL) AS parent_element"
    )
    return (
        loaded.unionByName(build_parent_rows(elements, elements).drop("parent_id"))
        .groupBy(ELEMENT_KEY)
        .agg(
            expr("bool_or(parent_element IS NULL) AS is_loaded"),
            expr("count_if(parent_element = 'way') AS n_ways"),
            expr("count_if(parent_element = 'relation') AS n_relations"),
        )
        .filter("NOT is_loaded")
        .drop("is_loaded")
    )
