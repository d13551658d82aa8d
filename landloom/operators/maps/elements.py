"""Flatten elements (one row each, with nested tags, refs and members) into the base tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, expr, greatest, inline, when

from landloom.functions.arrays import bound, sorted_distinct
from landloom.functions.utm import lat_lon_validation_error
from landloom.model import MapTables, filter_by_kind
from landloom.operators.spatial.projection import ValidationResult, project, split_valid


def way_kind(refs: str) -> Column:
    """Return ``POLYGON`` if a way's first and last node ids match, else ``LINESTRING``."""
    return expr(f"""CASE get({refs}, 0) = try_element_at({refs}, -1)
            WHEN true THEN 'POLYGON' WHEN false THEN 'LINESTRING' END""")


def split_projectable(elements: DataFrame) -> ValidationResult:
    """Separate valid elements from nodes whose coordinates cannot be projected."""
    return split_valid(
        elements, when(expr("osm_element = 'node'"), lat_lon_validation_error())
    )


def build_node_rows(elements: DataFrame, zone: int, *extra_columns: str) -> DataFrame:
    """Return ``node_id, x, y``, with coordinates in metres in the UTM ``zone``."""
    projected = project(filter_by_kind(elements, "node"), zone)
    return projected.selectExpr("osm_id AS node_id", "x", "y", *extra_columns)


def build_way_node_rows(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``way_id, pos, node_id`` per way node, with 1-based positions and duplicates kept."""
    return (
        filter_by_kind(elements, "way")
        .selectExpr(
            "osm_id AS way_id", "posexplode(refs) AS (pos, node_id)", *extra_columns
        )
        .withColumn("pos", expr("pos + 1"))
    )


def build_member_rows(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per relation member.

    ``member_no`` is the position within the relation, and ``pos`` within the same kind and role.
    Members are sorted and grouped inside each row, so numbering needs no shuffle.
    """
    sorted_members_sql = """sort_array(transform(members, (member, i) ->
        struct(member.kind, coalesce(member.role, '') AS role, i + 1 AS member_no, member.ref)))"""
    group_starts_sql = """filter(sequence(0, size(m) - 1), i ->
        i = 0 OR m[i].kind != m[i - 1].kind OR m[i].role != m[i - 1].role)"""
    groups_sql = """transform(starts, (start, n) ->
        slice(m, start + 1, coalesce(get(starts, n + 1), size(m)) - start))"""
    explode_groups_sql = f"explode({bound('m', sorted_members_sql, bound('starts', group_starts_sql, groups_sql))}) AS run"
    return (
        filter_by_kind(elements, "relation")
        .filter("size(members) > 0")
        .selectExpr("osm_id", explode_groups_sql, *extra_columns)
        .selectExpr("osm_id", "posexplode(run) AS (place, member)", *extra_columns)
        .selectExpr(
            "osm_id AS rel_id",
            "member.member_no",
            "member.kind AS osm_element",
            "member.ref AS osm_id",
            "member.role AS osm_role",
            "place + 1 AS pos",
            *extra_columns,
        )
    )


def build_tag_rows(elements: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct tag of each element."""
    tag_pairs = inline(sorted_distinct("tags")).alias("tag_key", "tag_value")
    return elements.select("osm_id", "osm_element", tag_pairs, *extra_columns)


def to_base_tables(elements: DataFrame, zone: int, *extra_columns: str) -> MapTables:
    """Build the base tables from valid elements, unique by element key and ``extra_columns``."""
    members = build_member_rows(elements, *extra_columns)
    return MapTables(
        build_node_rows(elements, zone, *extra_columns),
        build_way_node_rows(elements, *extra_columns),
        members.select(
            "rel_id", "osm_id", "osm_element", "pos", "osm_role", *extra_columns
        ),
        build_tag_rows(elements, *extra_columns),
    )


def with_counts(elements: DataFrame) -> DataFrame:
    """Add ``n_refs``, the node or member count, and ``n_tags``, the distinct tag count."""
    n_refs = expr("greatest(array_size(refs), array_size(members), 0L)")
    n_tags = greatest(array_size(sorted_distinct("tags")), expr("0L"))
    return elements.withColumns({"n_refs": n_refs, "n_tags": n_tags})


def with_position_and_counts(elements: DataFrame, zone: int) -> DataFrame:
    """Add projected ``x, y`` for nodes, and the columns of :func:`with_counts`."""
    is_valid_node = expr("osm_element = 'node'") & lat_lon_validation_error().isNull()
    return with_counts(project(elements, zone, is_valid_node))
