"""Reports, queries and exports for built layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_distinct, expr, lit

from landloom.functions.geometry import bounds_intersect
from landloom.functions.utm import zone_srid
from landloom.functions.wkb import point_wkb
from landloom.model import (
    BOUNDS_COLUMNS,
    ELEMENT_KEY,
    FEATURE_KEY,
    Box,
    Layers,
    MapTables,
)
from landloom.operators.maps.gaps import mark_loaded
from landloom.operators.maps.layers import LAYER_ROW_KEY, union_layers
from landloom.operators.quantiles import approximate_quantiles
from landloom.operators.ranking import number_rows
from landloom.operators.spatial.wkb import multi_line_wkb, multi_polygon_wkb
from landloom.runtime import materialize

_EXPORT_TYPES = {
    "points": ("Point", point_wkb),
    "lines": ("MultiLineString", multi_line_wkb),
    "polygons": ("MultiPolygon", multi_polygon_wkb),
}


def summarize_classes(layers: Layers) -> DataFrame:
    """Count rows and distinct elements, and sum length and area, per layer, tag key and value."""
    return (
        union_layers(layers)
        .groupBy("layer", "tag_key", "tag_value")
        .agg(
            expr("count(*) AS n_rows"),
            count_distinct(*ELEMENT_KEY).alias("n_elements"),
            F.sum("geo_len").alias("total_len"),
            F.sum("geo_area").alias("total_area"),
        )
    )


def compute_size_quantiles(layers: Layers) -> DataFrame:
    """Compute approximate quantiles of line length and non-empty polygon area per feature key."""
    lengths = layers.lines.selectExpr("'lines' AS layer", "tag_key", "geo_len AS size")
    areas = layers.polygons.selectExpr(
        "'polygons'", "tag_key", "IF(geom_issue = 'empty', NULL, geo_area)"
    )
    return approximate_quantiles(
        lengths.union(areas), ["layer", "tag_key"], "size", "n_shapes"
    )


def get_layer_bounds(layers: Layers) -> DataFrame:
    """Return each layer row's bounding box, which is null if it has no position or polygon."""
    return union_layers(layers).select(*LAYER_ROW_KEY, *BOUNDS_COLUMNS)


def filter_by_window(rows: DataFrame, window: Box) -> DataFrame:
    """Return the rows whose bounding box intersects ``window``.

    For stored layers, the predicate is pushed down to the Parquet scan to skip row groups.
    """
    return rows.filter(bounds_intersect(window))


def find_features_without_geometry(
    features: DataFrame, layers: Layers, tables: MapTables
) -> DataFrame:
    """Return the features with no usable geometry in any layer, along with the ``reason``."""
    rows = union_layers(layers).selectExpr(
        *FEATURE_KEY, "min_x IS NOT NULL AS is_usable"
    )
    unusable = (
        rows.unionByName(features, allowMissingColumns=True)
        .groupBy(FEATURE_KEY)
        .agg(bool_or("is_usable").alias("is_usable"))
        .filter("is_usable IS NOT TRUE")
    )
    return mark_loaded(
        materialize(unusable, "unusable"), tables, "is_loaded"
    ).selectExpr(
        *FEATURE_KEY,
        """CASE WHEN NOT is_loaded THEN 'not_loaded'
                WHEN NOT is_usable THEN 'empty_polygon'
                WHEN osm_element = 'way' THEN 'too_few_vertices'
                ELSE 'no_usable_members' END AS reason""",
    )


def export_layer(name: str, rows: DataFrame) -> DataFrame:
    """Return a layer with consecutive ``objectid`` values and WKB geometry of a single type."""
    geometry_type, encode = _EXPORT_TYPES[name]
    key_columns = [column for column in LAYER_ROW_KEY if column in rows.columns]
    export_rows = rows.select(
        *key_columns, expr("min_x IS NULL AS is_empty"), "geometry", "srid"
    )
    return number_rows(export_rows, key_columns, "objectid").rows.select(
        "objectid",
        *FEATURE_KEY,
        "osm_role",
        lit(geometry_type).alias("geometry_type"),
        "is_empty",
        encode("geometry").alias("wkb"),
        "srid",
    )


def export_nodes(nodes: DataFrame, zone: int) -> DataFrame:
    """Return each node as a WKB point with its SRID."""
    return nodes.selectExpr("node_id", "struct(x, y) AS point").select(
        "node_id", point_wkb("point").alias("wkb"), lit(zone_srid(zone)).alias("srid")
    )
