"""Queries that validate, convert and export coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.utm import grid_validation_error
from landloom.model import DEFAULT_ZONE, union_all
from landloom.operators.spatial import projection
from landloom.plans import coordinates
from landloom.plans.layers import export_nodes
from landloom.runtime import new_scratch_path
from landloom.sources.tables import read_map, read_table


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source node and grid point with its first validation error, if any."""
    release = coordinates.validate_coordinates(
        read_table(spark, data_dir, "source_elements"),
        read_table(spark, data_dir, "grid_points"),
        new_scratch_path(spark, "coordinates"),
    )
    return union_all(map(release.read, ["valid", "rejected"])).select(
        "origin", "id", "reason"
    )


def assign_utm_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source node's UTM zone, latitude band and central meridian."""
    nodes = coordinates.extract_node_positions(
        read_table(spark, data_dir, "source_elements")
    )
    return projection.with_zones(nodes).drop("lat", "lon")


def project_to_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid source node to its own UTM zone, in metres."""
    source = read_table(spark, data_dir, "source_elements")
    return coordinates.project_nodes(source, new_scratch_path(spark, "projected")).read(
        "projected"
    )


def unproject_from_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid grid point from UTM to latitude and longitude in degrees."""
    points = read_table(spark, data_dir, "grid_points")
    return coordinates.unproject_points(
        points, new_scratch_path(spark, "degrees")
    ).read("degrees")


def reproject_grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject valid grid points from the map's zone and its two neighbours to the map's zone."""
    valid_points = (
        read_table(spark, data_dir, "grid_points")
        .filter(grid_validation_error().isNull())
        .distinct()
    )
    reprojected = projection.reproject(valid_points, DEFAULT_ZONE)
    return reprojected.selectExpr("point_id", "zone_number AS source_zone", "x", "y")


def export_points_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored node as a well-known binary (WKB) point."""
    return export_nodes(
        read_map(spark, data_dir), new_scratch_path(spark, "export")
    ).read("nodes")


COORDINATE_PROBLEMS_SQL = """
SELECT DISTINCT 'node' AS origin, osm_id AS id, CASE
    WHEN lat IS NULL OR lat < -80 OR lat > 84 THEN 'lat'
    WHEN lon IS NULL OR lon < -180 OR lon > 180 THEN 'lon' END AS reason
FROM source_elements WHERE osm_element = 'node'
UNION
SELECT 'grid', point_id, CASE
    WHEN (nullif(zone_letter, '') IS NULL) = (northern IS NULL) THEN 'hemisphere'
    WHEN easting IS NULL OR easting < 100000 OR easting >= 1000000 THEN 'easting'
    WHEN northing IS NULL OR northing < 0 OR northing > 10000000 THEN 'northing'
    WHEN zone_number IS NULL OR zone_number < 1 OR zone_number > 60 THEN 'zone_number'
    WHEN NOT regexp_full_match(zone_letter, '[C-HJ-NP-Xc-hj-np-x]?') THEN 'zone_letter' END
FROM grid_points
"""

UTM_ZONES_SQL = """
SELECT DISTINCT osm_id AS node_id, zone::INTEGER AS zone_number,
    CASE WHEN zone IS NOT NULL THEN 'CDEFGHJKLMNPQRSTUVWXX'[floor((lat + 80) / 8)::INTEGER + 1] END
        AS zone_letter,
    (6 * zone - 183)::INTEGER AS central_lon
FROM (
    SELECT *, CASE
        WHEN (lat BETWEEN -80 AND 84 AND lon BETWEEN -180 AND 180) IS NOT TRUE THEN NULL
        WHEN lon = 180 THEN 60
        WHEN lat >= 56 AND lat < 64 AND lon >= 3 AND lon < 12 THEN 32
        WHEN lat >= 72 AND lon BETWEEN 0 AND 9 THEN 31
        WHEN lat >= 72 AND lon BETWEEN 0 AND 21 THEN 33
        WHEN lat >= 72 AND lon BETWEEN 0 AND 33 THEN 35
        WHEN lat >= 72 AND lon BETWEEN 0 AND 42 THEN 37
        ELSE floor((lon + 180) / 6) + 1 END AS zone
    FROM source_elements WHERE osm_element = 'node')
"""
