"""Queries that build and report on the point, line and polygon layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.model import (
    ELEMENT_KEY,
    FEATURE_KEY,
    Box,
    Layers,
    select_element_ids,
    union_with_table_name,
)
from landloom.operators.maps import layer_reports, layers
from landloom.operators.maps.features import match_features
from landloom.operators.spatial import containment
from landloom.plans import layers as jobs
from landloom.plans.loading import copy_map
from landloom.queries.inputs import (
    read_map_and_feature_elements,
    read_map_and_catalog,
    read_map_documents,
)
from landloom.queries.tags import FEATURES_SQL
from landloom.runtime import prevent_filter_pushdown, run_concurrently, new_scratch_path
from landloom.sources.layers import read_layers
from landloom.sources.tables import read_table

# Bounding box of the study region in the map's UTM zone, in metres.
QUERY_BBOX = Box(left=280_000, bottom=5_200_000, right=425_000, top=5_325_000)

_LAYER_MEASURE_COLUMNS = [
    *layers.LAYER_ROW_KEY,
    "point_x",
    "point_y",
    "geo_len",
    "geo_area",
    "geom_issue",
]


def _built(spark: SparkSession, data_dir: str) -> Layers:
    return layers.build_layers(*read_map_and_catalog(spark, data_dir))


def _read_layer_rows(spark: SparkSession, layers_dir: str) -> DataFrame:
    """Read stored layer rows, casting coordinates to double so that ``far_points`` values fit."""
    stored_layers = read_layers(spark, layers_dir)
    coordinate_cols = {
        f"point_{axis}": expr(
            f"coalesce(double(point_{axis}), round(geometry.{axis}, 4))"
        )
        for axis in "xy"
    }
    return layers.union_layers(
        stored_layers._replace(points=stored_layers.points.withColumns(coordinate_cols))
    )


def points_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return node features and the node members of relation features, with their coordinates."""
    points = layers.build_point_layer(*read_map_and_feature_elements(spark, data_dir))
    return points.select(
        *FEATURE_KEY, "osm_role", "pos", "node_id", "point_x", "point_y"
    )


def lines_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open way features and the merged lines of relation features, with their lengths."""
    lines = layers.build_line_layer(
        layers.resolve_feature_ways(*read_map_and_catalog(spark, data_dir))
    )
    return lines.select(*FEATURE_KEY, "osm_role", "n_parts", "geo_len", "geometry")


def polygons_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygons of way and relation features, with their perimeters and areas."""
    polygons = layers.build_polygon_layer(
        layers.resolve_feature_ways(*read_map_and_catalog(spark, data_dir))
    )
    return polygons.select(
        *FEATURE_KEY,
        "built_from",
        "osm_role",
        "geo_len",
        "geo_area",
        "geom_issue",
        "geometry",
    )


def build_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three layers of the stored map and return their rows with measurements."""
    output = new_scratch_path(spark, "layers")
    jobs.build_layers(*read_map_and_catalog(spark, data_dir), output)
    return layers.union_layers(read_layers(spark, output)).select(
        _LAYER_MEASURE_COLUMNS
    )


def legacy_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build layer rows using legacy per-relation assembly, for comparison with legacy output."""
    legacy_layers = layers.build_layers(
        *read_map_and_catalog(spark, data_dir), legacy=True
    )
    return layers.union_layers(legacy_layers).select(_LAYER_MEASURE_COLUMNS)


def map_files_to_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the map job end to end on the downloads alone and return the layer rows."""
    output = new_scratch_path(spark, "map-job")
    catalog = read_table(spark, data_dir, "map_catalog")
    jobs.files_to_layers(read_map_documents(spark, data_dir), catalog, output)
    return _read_layer_rows(spark, f"{output}/layers").select(_LAYER_MEASURE_COLUMNS)


def update_map_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the downloads into a copy of the stored map, backfill once and return the layer rows."""
    output = new_scratch_path(spark, "map")
    tables, catalog = read_map_and_catalog(spark, data_dir)
    copy_map(tables, output)
    source = read_table(spark, data_dir, "source_elements")
    jobs.update_map(read_map_documents(spark, data_dir), source, catalog, output)
    return _read_layer_rows(spark, f"{output}/layers").select(_LAYER_MEASURE_COLUMNS)


def build_layers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the layers of the worldwide source, with each element in its own UTM zone."""
    output = new_scratch_path(spark, "layers")
    inputs = (
        read_table(spark, data_dir, name) for name in ("source_elements", "map_catalog")
    )
    jobs.build_layers_by_zone(*inputs, output)
    return _read_layer_rows(spark, output).select(*_LAYER_MEASURE_COLUMNS, "srid")


def refresh_changed_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored map's layers from the downloads and return the affected features."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    output = new_scratch_path(spark, "layers")
    _, update = run_concurrently(
        spark,
        lambda: jobs.build_layers(tables, catalog, output),
        lambda: jobs.prepare_update(
            read_map_documents(spark, data_dir), tables, catalog
        ),
    )
    return jobs.apply_update(update, output).read("changes")


def export_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each layer row with a sequential ID and its geometry as well-known binary (WKB)."""
    release = jobs.export_layers(
        _built(spark, data_dir), new_scratch_path(spark, "export")
    )
    return union_with_table_name(
        {name: release.read(name) for name in Layers._fields}, "layer"
    )


def feature_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize count, length and area per layer and feature class."""
    return layer_reports.summarize_classes(_built(spark, data_dir))


def approx_feature_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate length and area quantiles per feature key to help detect outliers."""
    return layer_reports.compute_size_quantiles(_built(spark, data_dir))


def layer_window_query(
    spark: SparkSession, data_dir: str, window: Box = QUERY_BBOX
) -> DataFrame:
    """Return the layer rows whose bounding box intersects the query window."""
    candidate_layers = layers.build_layers_near(
        *read_map_and_catalog(spark, data_dir), window
    )
    bounds = prevent_filter_pushdown(layer_reports.get_layer_bounds(candidate_layers))
    return layer_reports.filter_by_window(bounds, window)


def features_without_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that have no usable geometry in any layer, with the reason."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    features = match_features(tables.tags, catalog)
    map_layers = layers.build_layers(tables, catalog)
    return layer_reports.find_features_without_geometry(features, map_layers, tables)


def land_cover_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point count, line length and covered area per feature key on a 250-metre grid."""
    release = jobs.build_grid(
        *read_map_and_catalog(spark, data_dir), new_scratch_path(spark, "grid")
    )
    return release.read("grid").drop("cell_size", "srid")


def points_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join feature nodes to the polygons that contain them, including boundary points."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    feature_ways = layers.resolve_feature_ways(tables, catalog)
    polygons = layers.build_element_polygons(feature_ways)
    points = tables.nodes.join(
        select_element_ids(feature_ways.featured, "node", "node_id"),
        "node_id",
        "left_semi",
    )
    matches = containment.points_in_polygons(
        points.toDF("point_id", "x", "y"), polygons, ELEMENT_KEY
    )
    return matches.withColumnRenamed("point_id", "node_id")


POINT_LAYER_SQL = f"""
SELECT f.*, NULL AS osm_role, NULL AS pos, osm_id AS node_id,
    x::DECIMAL(12, 4) AS point_x, y::DECIMAL(12, 4) AS point_y
FROM ({FEATURES_SQL}) f LEFT JOIN map_nodes ON node_id = osm_id WHERE osm_element = 'node'
UNION
SELECT f.*, coalesce(osm_role, ''), pos, node_id, x::DECIMAL(12, 4), y::DECIMAL(12, 4)
FROM ({FEATURES_SQL}) f
JOIN map_members m ON f.osm_element = 'relation' AND rel_id = f.osm_id
JOIN map_nodes ON m.osm_element = 'node' AND node_id = m.osm_id
"""
