"""Land cover statistics: place count, line length and covered area per grid cell and feature key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, inline, lit

from landloom.model import MapTables, union_all
from landloom.operators.maps import layers
from landloom.operators.spatial.grid import (
    CELL_KEY,
    compute_coverage_by_cell,
    compute_length_by_cell,
)

CELL_METRES = 250.0


def compute_land_cover(
    tables: MapTables, catalog: DataFrame, cell_size: float = CELL_METRES
) -> DataFrame:
    """Compute ``n_places, line_m, covered_m2`` for each cell and ``tag_key`` with data.

    An element counts once per key, regardless of its tag values. Overlapping lines each count in
    full, while an area covered by several polygons counts only once.
    """
    if not cell_size > 0:
        raise ValueError("the size of a cell must be positive")
    distinct_tag_keys = expr(
        "transform(array_distinct(features.tag_key), tag_key -> struct(tag_key))"
    )
    featured, ways, routed = layers.resolve_feature_ways(tables, catalog)
    featured, ways = (
        df.withColumn("features", distinct_tag_keys) for df in (featured, ways)
    )
    feature_ways = layers.FeatureWays(featured, ways, routed)

    nodes = layers.select_features_by_kind(featured, "node", "node_id").join(
        tables.nodes, "node_id"
    )
    cell_columns = (floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy")
    measures = {
        "n_places": nodes.select(
            *cell_columns, inline("features"), lit(1).alias("n_places")
        ),
        "line_m": compute_length_by_cell(
            layers.build_line_layer(feature_ways), "tag_key", cell_size
        ),
        "covered_m2": compute_coverage_by_cell(
            layers.build_polygon_layer(feature_ways), "tag_key", cell_size
        ),
    }
    grouped = union_all(measures.values()).groupBy(*CELL_KEY, "tag_key")
    return grouped.agg(*(expr(f"nvl(sum({name}), 0) AS {name}") for name in measures))
