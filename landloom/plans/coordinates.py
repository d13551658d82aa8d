"""Jobs that validate and convert coordinates. Invalid rows are quarantined with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landloom.functions import utm
from landloom.model import filter_by_kind, union_with_table_name
from landloom.operators.spatial import projection
from landloom.sources.releases import Release, publish


def extract_node_positions(source: DataFrame) -> DataFrame:
    """Return the distinct ``node_id, lat, lon`` rows for the nodes in the source."""
    return (
        filter_by_kind(source, "node")
        .selectExpr("osm_id AS node_id", "lat", "lon")
        .distinct()
    )


def validate_coordinates(
    source: DataFrame,
    grid_points: DataFrame,
    output: str,
    fail_on_invalid: bool = False,
) -> Release:
    """Write nodes and grid points to ``valid`` or ``rejected``; optionally fail on invalid rows."""
    nodes = extract_node_positions(source).withColumn(
        "reason", utm.lat_lon_validation_error()
    )
    points = grid_points.distinct().withColumn("reason", utm.grid_validation_error())
    validation_results = union_with_table_name(
        {
            "node": nodes.withColumnRenamed("node_id", "id"),
            "grid": points.withColumnRenamed("point_id", "id"),
        },
        "origin",
    )
    valid, rejected = projection.split_valid(
        validation_results, col("reason"), fail_on_invalid
    )
    return publish(output, {"valid": valid, "rejected": rejected})


def project_nodes(source: DataFrame, output: str, zone: int | None = None) -> Release:
    """Project nodes to UTM metres, using ``zone`` if given or each node's own zone otherwise."""
    valid, rejected = projection.split_valid(
        extract_node_positions(source), utm.lat_lon_validation_error()
    )
    zone_number = "zone_number" if zone is None else utm.validate_zone(zone)
    projected = projection.with_zones(projection.project(valid, zone)).selectExpr(
        "node_id",
        "x",
        "y",
        f"{zone_number} AS zone_number",
        "zone_letter",
        f"concat({zone_number}, zone_letter) AS zone_label",
    )
    return publish(output, {"projected": projected, "quarantine": rejected})


def unproject_points(
    grid_points: DataFrame, output: str, lenient: bool = False
) -> Release:
    """Convert UTM points to degrees; ``lenient`` accepts coordinates outside the zone bounds."""
    valid, rejected = projection.split_valid(
        grid_points.distinct(), utm.grid_validation_error(not lenient)
    )
    unprojected = projection.unproject(valid).select(
        "point_id", "is_northern", "lat", "lon"
    )
    return publish(output, {"degrees": unprojected, "quarantine": rejected})
