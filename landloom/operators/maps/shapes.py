"""Build way and relation geometries before they are joined to their features.

Every array collected here holds the geometry of a single output row: the vertices of one way, or
the member ways of one relation and role. All other metrics use aggregates that collect no arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    reverse,
    size,
    sort_array,
    when,
)

from landloom.functions import geometry
from landloom.functions.arrays import drop_consecutive_duplicates
from landloom.model import filter_by_kind
from landloom.operators.maps.merging import deduplicate_members
from landloom.operators.spatial import assembly
from landloom.runtime import join_lookup

IS_RING_ROLE = "osm_role IN ('outer', 'inner')"

# Rings with at most this many vertices (nearly all of them) are validated inside the JVM.
SHORT_RING_THRESHOLD = 24


def build_ways(way_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assemble each way's nodes into a ``line``, skipping and counting missing nodes.

    ``is_closed`` compares the endpoint coordinates and is null for ways with fewer than two
    vertices, which have no geometry. ``closed_by_id`` compares the first and last node ids, even
    if those nodes are missing.
    """
    return build_ways_from_vertices(way_nodes.join(nodes, "node_id", "left"))


def build_ways_from_vertices(way_nodes: DataFrame) -> DataFrame:
    """Build ways as in :func:`build_ways`, from way nodes that already have ``x, y`` columns."""
    sort_key = "struct(pos, node_id)"
    vertices = (
        "collect_list(IF(x IS NULL, NULL, struct(pos, node_id, struct(x, y) AS point)))"
    )
    return (
        # The upstream join spreads each way across partitions, so map-side aggregation would
        # only produce single-node lists and would not reduce the shuffle.
        way_nodes.repartition("way_id")
        .groupBy("way_id")
        .agg(
            expr(f"sort_array({vertices}).point AS line"),
            expr("int(count(x)) AS n_vertices"),
            expr("int(count(*) - count(x)) AS n_missing"),
            expr(f"min({sort_key}).node_id = max({sort_key}).node_id AS closed_by_id"),
        )
        .selectExpr(
            "* EXCEPT (closed_by_id)",
            "IF(n_vertices < 2, NULL, line[0] = element_at(line, -1)) AS is_closed",
            "closed_by_id",
        )
    )


def with_ring_check(ways: DataFrame) -> DataFrame:
    """Add ``is_ring``: whether the line encloses an area without crossing or touching itself."""
    is_long = expr(f"size(ring) > {SHORT_RING_THRESHOLD}")
    is_ring = (
        when(is_long, assembly.is_valid_ring(when(is_long, col("ring"))))
        .when(col("is_closed"), geometry.is_valid_short_ring("ring"))
        .otherwise(False)
    )
    ways_with_ring = ways.withColumn(
        "ring", when(col("is_closed"), drop_consecutive_duplicates("line"))
    )
    return ways_with_ring.withColumn("is_ring", is_ring).drop("ring")


def get_way_members(members: DataFrame, relations: DataFrame) -> DataFrame:
    """Return ``rel_id, osm_role, pos, way_id`` for the distinct way members of ``relations``."""
    way_members = filter_by_kind(members, "way").join(relations, "rel_id", "left_semi")
    return deduplicate_members(
        way_members.selectExpr("rel_id", "osm_role", "pos", "osm_id AS way_id")
    )


def route_members(members: DataFrame, ways: DataFrame) -> DataFrame:
    """Join way members to their ways and add the ``target`` type: ring, polygon or line."""
    target = f"IF({IS_RING_ROLE}, 'ring', IF(is_closed, 'polygon', 'line')) AS target"
    return join_lookup(members, ways.filter("n_vertices > 1"), "way_id").selectExpr(
        "*", target
    )


def measure_polygons(polygons: DataFrame) -> DataFrame:
    """Add ``n_parts``, ``geo_len`` (perimeter), ``geo_area``, ``geom_issue`` and a bounding box."""
    return polygons.withColumns(
        {
            "n_parts": size("geometry"),
            "geo_len": geometry.perimeter("geometry"),
            "geo_area": geometry.area("geometry"),
            "geom_issue": expr("IF(size(geometry) = 0, 'empty', NULL)"),
            **geometry.bounding_box("flatten(flatten(geometry))"),
        }
    )


def build_way_lines(ways: DataFrame) -> DataFrame:
    """Build a single-line geometry, with measurements, for each open way."""
    return (
        ways.filter("NOT is_closed")
        .selectExpr("*", "array(line) AS geometry", "1 AS n_parts")
        .withColumns(
            {"geo_len": geometry.length("geometry"), **geometry.bounding_box("line")}
        )
    )


def build_way_polygons(ways: DataFrame) -> DataFrame:
    """Build a polygon, with measurements, for each closed way; invalid rings get empty geometry."""
    polygon = "array(IF(signed_area > 0, ring, reverse(ring)))"
    return (
        ways.filter("is_closed")
        .withColumn("ring", drop_consecutive_duplicates("IF(is_ring, line, array())"))
        .withColumn("signed_area", geometry.signed_area("ring"))
        .withColumns(
            {
                "geometry": expr(f"IF(is_ring, array({polygon}), array())"),
                "geo_len": geometry.round_measure(geometry.line_length("ring")),
                "geo_area": geometry.round_measure(F.abs("signed_area")),
                "geom_issue": expr("IF(is_ring, NULL, 'empty')"),
                **geometry.bounding_box("IF(is_ring, line, NULL)"),
            }
        )
    )


def _aggregate_by_role(member_ways: DataFrame, *aggregates: Column) -> DataFrame:
    return member_ways.groupBy("rel_id", "osm_role").agg(*aggregates)


def build_relation_lines(member_ways: DataFrame) -> DataFrame:
    """Merge the open member ways of each relation and role into the longest possible lines.

    Length and bounds are plain aggregates, so a query that selects only those collects no lines.
    """
    merged = _aggregate_by_role(
        member_ways.filter("target = 'line'").withColumns(
            geometry.bounding_box("line")
        ),
        expr("count(*) AS n_ways"),
        geometry.round_measure(F.sum(geometry.line_length("line"))).alias("geo_len"),
        *(F.min(name).alias(name) for name in ("min_x", "min_y")),
        *(F.max(name).alias(name) for name in ("max_x", "max_y")),
        assembly.merge_lines(expr("sort_array(collect_list(line))")).alias("geometry"),
    )
    return merged.withColumn("n_parts", size("geometry"))


def build_relation_closed_polygons(member_ways: DataFrame) -> DataFrame:
    """Build a polygon per distinct valid ring for each relation and role except outer and inner.

    A nested ring also becomes a hole in the smallest ring that contains it.
    """
    rings = member_ways.filter("target = 'polygon'").withColumn(
        "ring", drop_consecutive_duplicates("line")
    )
    valid_ring = when(col("is_ring"), geometry.canonical_ring("ring"))
    shells_and_holes = expr("concat(rings, transform(rings, ring -> reverse(ring)))")
    is_single_ring = size("rings") == 1
    nested = assembly.nest_rings(when(~is_single_ring, shells_and_holes))
    polygons = when(is_single_ring, array("rings")).otherwise(nested)
    rings_by_role = _aggregate_by_role(
        rings, sort_array(collect_set(valid_ring)).alias("rings")
    )
    return measure_polygons(
        rings_by_role.select("rel_id", "osm_role", polygons.alias("geometry"))
    )


def build_role_polygons(member_ways: DataFrame) -> DataFrame:
    """Polygonize each relation's outer ways and inner ways separately.

    Most roles consist of a single valid ring, which becomes a polygon without leaving the JVM.
    """
    lines = member_ways.filter("target = 'ring'").withColumn(
        "line", drop_consecutive_duplicates("line")
    )
    canonical_line = "IF(size(line) < 2, NULL, least(line, reverse(line)))"
    lines_by_role = _aggregate_by_role(
        lines,
        expr(f"sort_array(collect_set({canonical_line})) AS lines"),
        expr("bool_or(is_ring) AS has_ring"),
    )
    is_single_ring = expr("has_ring AND size(lines) = 1")
    ring = get("lines", 0)
    shell = when(geometry.signed_area("get(lines, 0)") > 0, ring).otherwise(
        reverse(ring)
    )
    assembled = assembly.nest_rings(
        assembly.enclosed_rings(when(~is_single_ring, col("lines")))
    )
    polygons = when(is_single_ring, array(array(shell))).otherwise(assembled)
    return measure_polygons(
        lines_by_role.select("rel_id", "osm_role", polygons.alias("geometry"))
    )


def subtract_inner(role_polygons: DataFrame) -> DataFrame:
    """Subtract each relation's inner polygons from its outer polygons.

    Takes the output of :func:`build_role_polygons`. A relation with one role keeps that geometry.
    """
    has_both_roles = "outer IS NOT NULL AND inner IS NOT NULL"
    rings = (
        expr(f"IF({has_both_roles}, flatten({role}), NULL)")
        for role in ("outer", "inner")
    )
    difference = assembly.difference(*rings)
    pivoted = role_polygons.groupBy("rel_id").agg(
        expr("count(*) AS n_roles"),
        expr("first(geometry) FILTER (WHERE osm_role = 'outer') AS outer"),
        expr("first(geometry) FILTER (WHERE osm_role = 'inner') AS inner"),
    )
    return measure_polygons(
        pivoted.select(
            "rel_id",
            "n_roles",
            expr(
                "IF(n_roles = 2, 'outer-inner', nvl2(outer, 'outer', 'inner')) AS osm_role"
            ),
            coalesce(when(expr(has_both_roles), difference), "outer", "inner").alias(
                "geometry"
            ),
        )
    )
