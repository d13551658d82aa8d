"""Build the point, line and polygon layers by joining features to their elements' geometries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, size

from landloom.functions import geometry
from landloom.model import (
    BOUNDS_COLUMNS,
    ELEMENT_KEY,
    FEATURE_KEY,
    Box,
    Layers,
    MapTables,
    select_element_ids,
    filter_by_kind,
    union_with_table_name,
)
from landloom.operators.maps import shapes
from landloom.operators.maps.features import collect_element_features
from landloom.operators.maps.merging import deduplicate_members
from landloom.runtime import join_lookup, materialize
from landloom.sources.schemas import COORDINATE

LAYER_ROW_KEY = ["layer", *FEATURE_KEY, "osm_role", "pos", "node_id"]

_NULL_ROLE_SQL = "string(NULL) AS osm_role"

# Ring row count in legacy mode, which counts roles per relation rather than per feature.
_LEGACY_ROW_COUNT_SQL = (
    "IF(n_roles = 2, n_features * n_features, IF(n_features = 1, 1, 0))"
)


class FeatureWays(NamedTuple):
    """Elements with features (``featured``), their ``ways`` with lines, and member ways (``routed``)."""

    featured: DataFrame
    ways: DataFrame
    routed: DataFrame


def _build_ways_by_id(tables: MapTables, way_ids: DataFrame) -> DataFrame:
    ways = shapes.build_ways(
        tables.way_nodes.join(way_ids, "way_id", "left_semi"), tables.nodes
    )
    return ways.drop("n_missing", "closed_by_id")


def select_features_by_kind(featured: DataFrame, kind: str, name: str) -> DataFrame:
    """Select the id, aliased as ``name``, and the ``features`` of each element of ``kind``."""
    return filter_by_kind(featured, kind).selectExpr(f"osm_id AS {name}", "features")


def _with_relation_features(rows: DataFrame, featured: DataFrame) -> DataFrame:
    return join_lookup(
        rows, select_features_by_kind(featured, "relation", "rel_id"), "rel_id"
    )


def _to_element_rows(
    rows: DataFrame, kind: str, id_column: str, *extra_columns: str
) -> DataFrame:
    return rows.selectExpr(
        f"'{kind}' AS osm_element", f"{id_column} AS osm_id", "features", *extra_columns
    )


def _explode_features(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *ELEMENT_KEY, "inline(features)", "* EXCEPT (osm_element, osm_id, features)"
    )


def build_member_ways(tables: MapTables, relations: DataFrame) -> DataFrame:
    """Build line geometries for only the member ways of ``relations``."""
    members = shapes.get_way_members(tables.members, relations)
    return shapes.route_members(
        members, shapes.with_ring_check(_build_ways_by_id(tables, members))
    )


def build_tagged_ways(tables: MapTables, featured: DataFrame) -> DataFrame:
    """Build line geometries for only the ways that have features."""
    features = select_features_by_kind(featured, "way", "way_id")
    return shapes.with_ring_check(
        _build_ways_by_id(tables, features).join(features, "way_id")
    )


def resolve_feature_ways(tables: MapTables, catalog: DataFrame) -> FeatureWays:
    """Match tags against the catalog and build each feature way and member way only once."""
    featured = materialize(collect_element_features(tables.tags, catalog), "features")
    members = shapes.get_way_members(
        tables.members, select_element_ids(featured, "relation", "rel_id")
    )
    features = select_features_by_kind(featured, "way", "way_id")
    member_way_ids = members.selectExpr("way_id", "true AS is_member").distinct()
    ways = (
        _build_ways_by_id(
            tables, features.select("way_id").union(member_way_ids.select("way_id"))
        )
        .join(features, "way_id", "left")
        .join(member_way_ids, "way_id", "left")
    )
    ways = materialize(shapes.with_ring_check(ways), "ways")
    routed = shapes.route_members(members, ways.filter("is_member").drop("features"))
    return FeatureWays(
        featured, ways.filter("features IS NOT NULL"), materialize(routed, "routed")
    )


def build_node_points(featured: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one point per node with features. Missing nodes are kept with null coordinates."""
    points = select_features_by_kind(featured, "node", "node_id").join(
        nodes, "node_id", "left"
    )
    point_columns = [_NULL_ROLE_SQL, "int(NULL) AS pos", "node_id", "x", "y"]
    return _to_element_rows(points, "node", "node_id", *point_columns)


def build_relation_points(
    featured: DataFrame, members: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build one point, with its role, per loaded node member of each relation with features."""
    points = (
        deduplicate_members(filter_by_kind(members, "node"))
        .selectExpr("rel_id", "osm_role", "pos", "osm_id AS node_id")
        .transform(_with_relation_features, featured)
        .join(nodes, "node_id")
    )
    return _to_element_rows(
        points, "relation", "rel_id", "osm_role", "pos", "node_id", "x", "y"
    )


def build_point_layer(tables: MapTables, featured: DataFrame) -> DataFrame:
    """Build the point layer from node features and the node members of relation features."""
    points = build_node_points(featured, tables.nodes).union(
        build_relation_points(featured, tables.members, tables.nodes)
    )
    return to_point_layer_rows(points)


def to_point_layer_rows(points: DataFrame) -> DataFrame:
    """Convert points with ``x, y`` and their element's ``features`` to point layer rows."""
    return _explode_features(points).selectExpr(
        "* EXCEPT (x, y)",
        *(f"try_cast({axis} AS {COORDINATE}) AS point_{axis}" for axis in "xy"),
        "IF(x IS NULL, NULL, struct(x, y)) AS geometry",
        *(f"{axis} AS {bound}_{axis}" for bound in ("min", "max") for axis in "xy"),
    )


def build_line_layer(feature_ways: FeatureWays, legacy: bool = False) -> DataFrame:
    """Build lines from open way features and relation features' open members, merged per role."""
    geometry_columns = ["n_parts", "geo_len", *BOUNDS_COLUMNS, "geometry"]
    relation_lines = _with_relation_features(
        shapes.build_relation_lines(feature_ways.routed), feature_ways.featured
    )
    lines = _to_element_rows(
        shapes.build_way_lines(feature_ways.ways),
        "way",
        "way_id",
        _NULL_ROLE_SQL,
        *geometry_columns,
    ).union(
        _to_element_rows(
            relation_lines,
            "relation",
            "rel_id",
            _NULL_ROLE_SQL if legacy else "osm_role",
            *geometry_columns,
        )
    )
    return _explode_features(lines)


def build_element_polygons(
    feature_ways: FeatureWays, legacy: bool = False
) -> DataFrame:
    """Build the polygon layer rows without exploding each element's ``features`` array."""
    geometry_columns = [
        "geo_len",
        "geo_area",
        "geom_issue",
        *BOUNDS_COLUMNS,
        "geometry",
    ]
    member_polygons = shapes.build_relation_closed_polygons(
        feature_ways.routed
    ).selectExpr(
        "rel_id",
        "'members' AS built_from",
        "osm_role",
        "0L AS n_roles",
        *geometry_columns,
    )
    ring_polygons = shapes.subtract_inner(
        shapes.build_role_polygons(feature_ways.routed)
    ).selectExpr(
        "rel_id",
        "IF(n_roles = 2, 'difference', 'single_role')",
        "osm_role",
        "n_roles",
        *geometry_columns,
    )
    relations = _with_relation_features(
        member_polygons.union(ring_polygons), feature_ways.featured
    )
    if legacy:
        repeat_count_sql = (
            f"int(IF(n_roles = 0, 1, {_LEGACY_ROW_COUNT_SQL} / n_features))"
        )
        relations = relations.withColumn("n_features", size("features")).withColumn(
            "features", expr(f"flatten(array_repeat(features, {repeat_count_sql}))")
        )
    way_columns = ["'way' AS built_from", _NULL_ROLE_SQL]
    geom_issue = expr(
        "coalesce(geom_issue, IF(osm_role = 'inner', 'inner_only', NULL))"
    )
    return (
        _to_element_rows(
            shapes.build_way_polygons(feature_ways.ways),
            "way",
            "way_id",
            *way_columns,
            *geometry_columns,
        )
        .union(
            _to_element_rows(
                relations,
                "relation",
                "rel_id",
                "built_from",
                "osm_role",
                *geometry_columns,
            )
        )
        .withColumn("geom_issue", geom_issue)
    )


def build_polygon_layer(feature_ways: FeatureWays, legacy: bool = False) -> DataFrame:
    """Build polygons from closed way features and relation features' closed members and rings."""
    return _explode_features(build_element_polygons(feature_ways, legacy))


def build_layers(tables: MapTables, catalog: DataFrame, legacy: bool = False) -> Layers:
    """Build all three layers, computing the shared features and ways once.

    ``legacy`` reproduces layers that were assembled per relation instead of per feature: relation
    lines lose their role, and ring rows are dropped or duplicated as :func:`role_counts` reports.
    """
    feature_ways = resolve_feature_ways(tables, catalog)
    points = build_point_layer(tables, feature_ways.featured)
    return Layers(
        points,
        build_line_layer(feature_ways, legacy),
        build_polygon_layer(feature_ways, legacy),
    )


def build_layers_near(tables: MapTables, catalog: DataFrame, window: Box) -> Layers:
    """Build layers, limiting lines and polygons to elements whose vertex bounds intersect ``window``."""
    featured, ways, routed = resolve_feature_ways(tables, catalog)
    bounds = geometry.bounding_box("line")
    intersects_window = geometry.bounds_intersect(window)
    bounds_aggs = (expr(f"{name[:3]}({name}) AS {name}") for name in BOUNDS_COLUMNS)
    relations = (
        routed.withColumns(bounds)
        .groupBy("rel_id")
        .agg(*bounds_aggs)
        .filter(intersects_window)
    )
    routed = materialize(
        join_lookup(routed, relations, "rel_id", "left_semi"), "routed"
    )
    nearby_ways = FeatureWays(
        featured, ways.withColumns(bounds).filter(intersects_window), routed
    )
    return Layers(
        build_point_layer(tables, featured),
        build_line_layer(nearby_ways),
        build_polygon_layer(nearby_ways),
    )


def union_layers(layers: Layers) -> DataFrame:
    """Union all layers without their geometry, recording each row's source in ``layer``."""
    layers_by_name = {
        name: rows.drop("geometry") for name, rows in layers._asdict().items()
    }
    return union_with_table_name(layers_by_name, "layer")


def role_counts(routed: DataFrame, featured: DataFrame) -> DataFrame:
    """Count roles and features per relation with rings, and report the effect of legacy assembly."""
    return (
        routed.filter(shapes.IS_RING_ROLE)
        .groupBy("rel_id")
        .agg(count_distinct("osm_role").alias("n_roles"))
        .transform(_with_relation_features, featured)
        .selectExpr("rel_id", "n_roles", "bigint(size(features)) AS n_features")
        .selectExpr(
            "*",
            "n_roles * n_features AS staged_rows",
            f"{_LEGACY_ROW_COUNT_SQL} AS legacy_rows",
        )
        .selectExpr(
            "*",
            """CASE WHEN legacy_rows < n_features THEN 'lost'
                    WHEN legacy_rows > n_features THEN 'multiplied' ELSE 'same' END AS effect""",
        )
    )
