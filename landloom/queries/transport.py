"""Queries for street networks and public transport routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.operators.maps import transport
from landloom.queries.inputs import read_map_and_catalog


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each street's connected component, to identify disconnected parts of the network."""
    return transport.find_street_components(
        transport.get_street_nodes(*read_map_and_catalog(spark, data_dir))
    )


def street_distance_to_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the street network distance from each street node to the nearest transit stop."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    streets = transport.get_street_nodes(tables, catalog)
    stops = transport.get_transit_stops(tables, catalog)
    return transport.compute_distance_to_stop(streets, tables.nodes, stops)


def transit_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's stops, platforms, length, parts and number of connecting routes."""
    return transport.summarize_routes(*read_map_and_catalog(spark, data_dir))
