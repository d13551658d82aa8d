"""Network analysis for streets and public transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from landloom.functions.geometry import line_length, round_measure, z_order
from landloom.model import MapTables, filter_by_kind, union_all
from landloom.operators import graphs
from landloom.operators.maps.features import get_ids_with_feature
from landloom.operators.maps.layers import build_member_ways
from landloom.operators.overlaps import count_overlaps
from landloom.operators.ranking import number_rows
from landloom.runtime import run_concurrently, join_lookup, materialize

STREET_KEY = "highway"
STOP_KEY = "public_transport"
ROUTE_KEY = "route"


def get_street_nodes(tables: MapTables, catalog: DataFrame) -> DataFrame:
    """Return the way-node rows that belong to streets."""
    street_ids = get_ids_with_feature(tables.tags, catalog, "way", "way_id", STREET_KEY)
    return join_lookup(tables.way_nodes, street_ids, "way_id", "left_semi")


def get_transit_stops(tables: MapTables, catalog: DataFrame) -> DataFrame:
    """Return ``node_id, x, y`` for the loaded public transport stops."""
    stop_ids = get_ids_with_feature(tables.tags, catalog, "node", "node_id", STOP_KEY)
    return tables.nodes.join(stop_ids, "node_id", "left_semi")


def find_street_components(way_nodes: DataFrame) -> DataFrame:
    """Label each street with the id and size of its connected component.

    Streets are connected by shared nodes. The component id is its smallest way id.
    """
    way_nodes = materialize(way_nodes.select("way_id", "node_id"), "streets")
    # Linking all streets at a junction to one of them gives the same connectivity as all pairs.
    junctions = (
        way_nodes.groupBy("node_id")
        .agg(F.min("way_id").alias("dst"), F.max("way_id").alias("last"))
        .filter("dst < last")
    )
    edges = join_lookup(way_nodes, junctions, "node_id").selectExpr(
        "way_id AS src", "dst"
    )
    components = graphs.connected_components(edges).toDF("way_id", "component_id")
    component_sizes = components.groupBy("component_id").count()
    return (
        way_nodes.select("way_id")
        .distinct()
        .join(
            join_lookup(components, component_sizes, "component_id"), "way_id", "left"
        )
        .selectExpr(
            "way_id",
            "coalesce(component_id, way_id) AS component_id",
            "coalesce(count, 1) AS component_size",
        )
    )


def compute_distance_to_stop(
    way_nodes: DataFrame, nodes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the network distance in metres from each loaded street node to the nearest target."""
    # Global row numbers identify each node's successor without moving a whole street into one task.
    numbered_nodes, _ = number_rows(
        way_nodes.join(nodes, "node_id"), ["way_id", "pos", "node_id"], "step"
    )
    successors = numbered_nodes.selectExpr(
        "way_id", "step - 1 AS step", "struct(node_id, x, y) AS next"
    )
    # Add a self-loop on each street's last node so that single-node streets are not dropped.
    segments = numbered_nodes.join(successors, ["way_id", "step"], "left").select(
        expr("node_id AS src"),
        expr("coalesce(next.node_id, node_id) AS dst"),
        expr("coalesce(hypot(next.x - x, next.y - y), 0) AS length"),
        z_order("x", "y").alias("z"),
    )
    sources = targets.selectExpr("node_id AS vertex")
    distances = graphs.shortest_distances(
        graphs.symmetrize_edges(segments), sources, near="z"
    )
    return distances.toDF("node_id", "distance_m")


def summarize_routes(tables: MapTables, catalog: DataFrame) -> DataFrame:
    """Compute each route's length and count its stops, platforms, parts and connections.

    A connection is another route that shares a stop with it.
    """
    routes = get_ids_with_feature(tables.tags, catalog, "relation", "rel_id", ROUTE_KEY)
    partial_stats = run_concurrently(
        catalog.sparkSession,
        lambda: _compute_stop_counts(tables, routes),
        lambda: _compute_way_stats(tables, routes),
    )
    metric_cols = ["n_stops", "n_platforms", "geo_len", "n_parts", "n_connections"]
    totals = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    return union_all([routes, *partial_stats]).groupBy("rel_id").agg(*totals)


def route_stops(tables: MapTables, catalog: DataFrame) -> DataFrame:
    """Return ``rel_id, node_id, x, y`` for each distinct pair of route and loaded stop."""
    routes = get_ids_with_feature(tables.tags, catalog, "relation", "rel_id", ROUTE_KEY)
    return _get_stop_members(tables, routes).join(tables.nodes, "node_id")


def _get_stop_members(tables: MapTables, routes: DataFrame) -> DataFrame:
    members = filter_by_kind(tables.members, "node").filter("osm_role = 'stop'")
    stop_refs = members.selectExpr("rel_id", "osm_id AS node_id")
    return join_lookup(stop_refs, routes, "rel_id", "left_semi").distinct()


def _compute_stop_counts(tables: MapTables, routes: DataFrame) -> DataFrame:
    stops = _get_stop_members(tables, routes).join(tables.nodes, "node_id", "left_semi")
    stops = materialize(
        stops.selectExpr("rel_id AS set_id", "node_id AS item"), "route-stops"
    )
    connections = count_overlaps(stops).toDF("rel_id", "n_connections")
    return union_all(
        [stops.selectExpr("set_id AS rel_id", "1 AS n_stops"), connections]
    )


def _compute_way_stats(tables: MapTables, routes: DataFrame) -> DataFrame:
    """Compute partial platform counts, lengths and part counts, to be summed per route.

    Parts are counted as connected components of a route's ways, without assembling its lines.
    """
    members = build_member_ways(tables, routes).select(
        "rel_id",
        "osm_role",
        "way_id",
        "target",
        monotonically_increasing_id().alias("vertex"),
        expr("array(line[0], element_at(line, -1)) AS ends"),
        line_length("line").alias("length"),
    )
    members = materialize(members, "route-ways")
    platforms = (
        members.filter("osm_role = 'platform'").select("rel_id", "way_id").distinct()
    )
    tracks = members.filter("target = 'line' AND osm_role != 'platform'")
    edges = (
        tracks.selectExpr("rel_id", "osm_role", "vertex", "inline(ends)")
        .groupBy("rel_id", "osm_role", "x", "y")
        .agg(
            expr("min(vertex) AS src"),
            expr("max(vertex) AS dst"),
            expr("count(*) AS n"),
        )
        .filter("n = 2")
    )
    non_root_vertices = graphs.connected_components(edges).filter("vertex != component")
    tracks_by_role = tracks.groupBy("rel_id", "osm_role")
    return union_all(
        [
            platforms.selectExpr("rel_id", "1 AS n_platforms"),
            tracks_by_role.agg(round_measure(F.sum("length")).alias("geo_len")),
            tracks.join(non_root_vertices, "vertex", "left_anti").selectExpr(
                "rel_id", "1 AS n_parts"
            ),
        ]
    )
