"""Build worldwide map layers, projecting each element entirely into the UTM zone of its anchor.

The *anchor* is the element's loaded node with the smallest id: the node itself, one of a way's
nodes, or one of a relation's node members and member ways' nodes. Nodes are projected only after
being joined to an element, so elements in different zones can share a node or way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from landloom.functions.utm import position_srid
from landloom.model import ELEMENT_KEY, Layers, filter_by_kind, union_all
from landloom.operators.maps import layers, shapes
from landloom.operators.maps.elements import (
    build_member_rows,
    build_tag_rows,
    build_way_node_rows,
)
from landloom.operators.maps.features import collect_element_features
from landloom.operators.spatial.projection import project_by_srid
from landloom.runtime import join_lookup, materialize

_ANCHOR_NODE_SQL = "min(struct(node_id, srid)) AS anchor"


def layers_by_zone(elements: DataFrame, catalog: DataFrame) -> Layers:
    """Build point, line and polygon layers with a per-row ``srid`` from valid, unique elements."""
    features = materialize(
        collect_element_features(build_tag_rows(elements), catalog), "features"
    )
    nodes = filter_by_kind(elements, "node").select(
        col("osm_id").alias("node_id"),
        "lat",
        "lon",
        position_srid("lat", "lon").alias("srid"),
    )
    members = materialize(
        build_member_rows(elements.join(features, ELEMENT_KEY, "left_semi")), "members"
    )
    required_elements = elements.join(
        features.select(ELEMENT_KEY).union(members.select(ELEMENT_KEY)),
        ELEMENT_KEY,
        "semi",
    )
    vertices = materialize(
        build_way_node_rows(required_elements).join(nodes, "node_id"), "vertices"
    )
    node_members = filter_by_kind(members, "node").selectExpr(
        "rel_id", "osm_role", "pos", "osm_id AS node_id"
    )
    node_members = materialize(node_members.join(nodes, "node_id"), "node-members")
    way_members = filter_by_kind(members, "way").selectExpr(
        "rel_id", "osm_role", "pos", "osm_id AS way_id"
    )

    way_anchors = (
        vertices.groupBy("way_id")
        .agg(expr(_ANCHOR_NODE_SQL))
        .select("way_id", "anchor.*")
    )
    anchor_candidates = union_all(
        [join_lookup(way_members, way_anchors, "way_id"), node_members]
    )
    relation_zones = (
        anchor_candidates.groupBy("rel_id")
        .agg(expr(_ANCHOR_NODE_SQL))
        .select("rel_id", "anchor.srid")
    )
    relation_zones = materialize(relation_zones, "zones")
    way_features = layers.select_features_by_kind(features, "way", "way_id").join(
        way_anchors, "way_id"
    )
    way_features = materialize(way_features.drop("node_id"), "zones")
    feature_ways = _resolve_feature_ways_by_zone(
        features, way_features, way_members.join(relation_zones, "rel_id"), vertices
    )

    points = layers.select_features_by_kind(features, "node", "node_id").join(
        nodes, "node_id"
    )
    node_members = node_members.drop("srid").join(relation_zones, "rel_id")
    node_members = node_members.join(
        layers.select_features_by_kind(features, "relation", "rel_id"), "rel_id"
    )
    points = points.selectExpr(
        "'node' AS osm_element", "node_id AS osm_id", "*"
    ).unionByName(
        node_members.selectExpr(
            "'relation' AS osm_element", "rel_id AS osm_id", "* EXCEPT (rel_id)"
        ),
        allowMissingColumns=True,
    )
    srids = relation_zones.selectExpr(
        "'relation' AS osm_element", "rel_id AS osm_id", "srid"
    ).union(way_features.selectExpr("'way'", "way_id", "srid"))
    return Layers(
        layers.to_point_layer_rows(project_by_srid(points).drop("lat", "lon")),
        layers.build_line_layer(feature_ways).join(srids, ELEMENT_KEY),
        layers.build_polygon_layer(feature_ways).join(srids, ELEMENT_KEY),
    )


def _resolve_feature_ways_by_zone(
    features: DataFrame,
    way_features: DataFrame,
    way_members: DataFrame,
    vertices: DataFrame,
) -> layers.FeatureWays:
    """Build each way once per zone in which it is used as a feature or a relation member."""
    way_zone_key = struct("way_id", "srid")
    way_zones = (
        way_features.select("way_id", "srid")
        .union(way_members.select("way_id", "srid"))
        .distinct()
    )
    projected = project_by_srid(join_lookup(vertices.drop("srid"), way_zones, "way_id"))
    ways = shapes.build_ways_from_vertices(projected.withColumn("way_id", way_zone_key))
    ways = materialize(shapes.with_ring_check(ways), "ways")
    member_ways = shapes.route_members(
        way_members.withColumn("way_id", way_zone_key), ways
    )
    ways_with_features = way_features.withColumn("way_id", way_zone_key).join(
        ways, "way_id"
    )
    ways_with_features = ways_with_features.withColumn("way_id", col("way_id.way_id"))
    return layers.FeatureWays(
        features, ways_with_features, materialize(member_ways, "routed")
    )
