"""Queries for the intermediate way and relation geometries used to build map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import length
from landloom.model import MapTables, select_element_ids
from landloom.operators.maps import layers, shapes
from landloom.queries.inputs import read_map_and_feature_elements
from landloom.queries.tags import FEATURES_SQL
from landloom.sources.tables import read_map

_ROLE_POLYGON_COLUMNS = [
    "rel_id",
    "osm_role",
    "n_parts",
    "geo_len",
    "geo_area",
    "geometry",
]


def _classify_feature_members(
    tables: MapTables, feature_elements: DataFrame
) -> DataFrame:
    return layers.build_member_ways(
        tables, select_element_ids(feature_elements, "relation", "rel_id")
    )


def build_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line for each stored way, with its missing node count and whether it is closed."""
    tables = read_map(spark, data_dir)
    return shapes.build_ways(tables.way_nodes, tables.nodes)


def route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member ways of relation features with their length and target geometry type."""
    return _classify_feature_members(
        *read_map_and_feature_elements(spark, data_dir)
    ).select(
        "rel_id",
        "osm_role",
        "pos",
        "way_id",
        "target",
        length("array(line)").alias("geo_len"),
    )


def relation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the open member ways of each relation feature by role."""
    lines = shapes.build_relation_lines(
        _classify_feature_members(*read_map_and_feature_elements(spark, data_dir))
    )
    return lines.select(
        "rel_id", "osm_role", "n_ways", "n_parts", "geo_len", "geometry"
    )


def way_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and measure a polygon for each closed way feature, flagging invalid rings."""
    polygons = shapes.build_way_polygons(
        layers.build_tagged_ways(*read_map_and_feature_elements(spark, data_dir))
    )
    return polygons.selectExpr(
        "way_id", "inline(features)", "geo_len", "geo_area", "geom_issue", "geometry"
    )


def relation_closed_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polygons from closed members of relation features, excluding outer and inner roles."""
    member_ways = _classify_feature_members(
        *read_map_and_feature_elements(spark, data_dir)
    )
    return shapes.build_relation_closed_polygons(member_ways).select(
        _ROLE_POLYGON_COLUMNS
    )


def role_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygonize the outer and inner ways of each relation feature separately."""
    return shapes.build_role_polygons(
        _classify_feature_members(*read_map_and_feature_elements(spark, data_dir))
    ).select(_ROLE_POLYGON_COLUMNS)


def polygons_with_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract inner polygons from outer polygons for each relation feature with both roles."""
    differences = shapes.subtract_inner(role_polygons(spark, data_dir)).filter(
        "n_roles = 2"
    )
    return differences.select("rel_id", "geo_len", "geo_area", "geom_issue", "geometry")


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which relations would be dropped or duplicated if rings were counted per relation."""
    tables, feature_elements = read_map_and_feature_elements(spark, data_dir)
    return layers.role_counts(
        _classify_feature_members(tables, feature_elements), feature_elements
    )


WAY_LINES_SQL = """
SELECT way_id, line, len(line)::INTEGER AS n_vertices, (len(ids) - len(line))::INTEGER AS n_missing,
    CASE WHEN len(line) > 1 THEN line[1] = line[-1] END AS is_closed,
    ids[1] = ids[-1] AS closed_by_id
FROM (
    SELECT way_id, list(node_id ORDER BY pos, node_id) AS ids,
        coalesce(list({x: x, y: y} ORDER BY pos, node_id) FILTER (x IS NOT NULL), []) AS line
    FROM map_way_nodes LEFT JOIN map_nodes USING (node_id) GROUP BY way_id)
"""

ROUTED_MEMBERS_SQL = f"""
SELECT DISTINCT rel_id, coalesce(osm_role, '') AS osm_role, pos, way_id,
    CASE WHEN osm_role IN ('outer', 'inner') THEN 'ring' WHEN is_closed THEN 'polygon' ELSE 'line'
    END AS target,
    round(list_sum([sqrt((line[i].x - line[i + 1].x) ^ 2 + (line[i].y - line[i + 1].y) ^ 2)
        FOR i IN range(1, n_vertices)]), 6) AS geo_len
FROM map_members JOIN ({WAY_LINES_SQL}) ON osm_element = 'way' AND osm_id = way_id
WHERE n_vertices > 1
    AND rel_id IN (SELECT osm_id FROM ({FEATURES_SQL}) WHERE osm_element = 'relation')
"""

ROLE_COUNTS_SQL = f"""
SELECT *, n_roles * n_features AS staged_rows,
    CASE WHEN staged_rows = 1 THEN 1 WHEN n_roles = 2 THEN n_features * n_features ELSE 0
    END AS legacy_rows,
    ['lost', 'same', 'multiplied'][sign(legacy_rows - n_features) + 2] AS effect
FROM (
    SELECT rel_id, count(DISTINCT osm_role) AS n_roles,
        count(DISTINCT (tag_key, tag_value)) AS n_features
    FROM ({ROUTED_MEMBERS_SQL})
    JOIN ({FEATURES_SQL}) ON osm_element = 'relation' AND osm_id = rel_id
    WHERE target = 'ring' GROUP BY rel_id)
"""
