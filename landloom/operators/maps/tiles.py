"""Build self-contained quarter-degree tiles of intersecting elements and their children."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from landloom.functions.geometry import segment_intersects_box_sql
from landloom.model import ELEMENT_KEY, TILE_KEY, Box, filter_by_kind
from landloom.operators.maps.extracts import build_way_segments, explode_way_vertices
from landloom.operators.maps.indexing import (
    PARENT_AS_ELEMENT,
    PARENT_KEY,
    filter_by_parent_kind,
    extract_node_positions,
    build_parent_rows,
)
from landloom.runtime import materialize

TILES_PER_DEGREE = 4
WORLD_BOUNDS = Box(-180, -90, 180, 90)

# Number of tiles on each side of the prime meridian (x) and the equator (y).
_HALF_EXTENT_TILES = {"x": 180 * TILES_PER_DEGREE, "y": 90 * TILES_PER_DEGREE}


def get_intersecting_tile_ranges(box: Box) -> tuple[range, range]:
    """Return the column and row ranges of the tiles that intersect or touch ``box``."""
    if (
        max(-box.left, box.right) > WORLD_BOUNDS.right
        or max(-box.bottom, box.top) > WORLD_BOUNDS.top
    ):
        raise ValueError(f"no tiles cover all of {box}")

    def get_tile_range(low: float, high: float, half_extent: int) -> range:
        first = max(math.ceil(low * TILES_PER_DEGREE) - 1, -half_extent)
        return range(first, min(math.floor(high * TILES_PER_DEGREE) + 1, half_extent))

    return get_tile_range(box.left, box.right, _HALF_EXTENT_TILES["x"]), get_tile_range(
        box.bottom, box.top, _HALF_EXTENT_TILES["y"]
    )


def _explode_tiles_sql(axis: str, low: str, high: str) -> str:
    """Return SQL that explodes the ``axis`` tile indices touching ``low`` to ``high`` degrees."""
    half_extent = _HALF_EXTENT_TILES[axis]
    first = f"ceil(greatest({low} * {TILES_PER_DEGREE}, {1 - half_extent})) - 1"
    last = f"floor(least({high} * {TILES_PER_DEGREE}, {half_extent - 1}))"
    tile_indices = f"IF({first} <= {last}, sequence(int({first}), int({last})), NULL)"
    return f"explode({tile_indices}) AS tile_{axis}"


def find_segment_tiles(segments: DataFrame) -> DataFrame:
    """Return the distinct tiles intersected by each element's segments (from ``a`` to ``b``).

    Candidates are generated per tile column, so a segment spanning the world is tested against a
    few thousand tiles rather than the million in its bounding box.
    """
    left, bottom, right, top = (
        f"((tile_{axis} + {offset}) / {TILES_PER_DEGREE})"
        for offset in (0, 1)
        for axis in "xy"
    )

    def interpolate_y(edge_x: str, vertical_fallback: int) -> str:
        fraction = f"nvl(try_divide({edge_x} - a.x, b.x - a.x), {vertical_fallback})"
        return f"a.y + (b.y - a.y) * greatest(0, least(1, {fraction}))"

    # Pad each side by one tile for rounding error; the intersection test drops false positives.
    y_at_edges = f"{interpolate_y(left, 0)}, {interpolate_y(right, 1)}"
    margin = f"1 / {TILES_PER_DEGREE}"
    return (
        segments.selectExpr(
            "*", _explode_tiles_sql("x", "least(a.x, b.x)", "greatest(a.x, b.x)")
        )
        .selectExpr(
            "*",
            f"greatest(least({y_at_edges}) - {margin}, least(a.y, b.y)) AS low",
            f"least(greatest({y_at_edges}) + {margin}, greatest(a.y, b.y)) AS high",
        )
        .selectExpr("*", _explode_tiles_sql("y", "low", "high"))
        .filter(segment_intersects_box_sql(left, bottom, right, top))
        .select(*TILE_KEY, *ELEMENT_KEY)
        .distinct()
    )


def assign_to_tiles(elements: DataFrame) -> DataFrame:
    """Return one row per element and tile, with a null tile for unassigned elements.

    ``elements`` must be distinct. A tile contains the elements that intersect it, boundary included
    (``is_inside``), plus their children regardless of location. A way is inside if any of its nodes
    or segments is, and a relation if any of its node or way members is.
    """
    positions = extract_node_positions(elements)
    parents = build_parent_rows(elements, elements)
    node_segments = positions.selectExpr(
        *ELEMENT_KEY, "struct(x, y) AS a", "struct(x, y) AS b"
    )
    nodes_and_ways = find_segment_tiles(
        node_segments.union(
            build_way_segments(explode_way_vertices(elements), positions)
        )
    )
    nodes_and_ways = materialize(nodes_and_ways, "tiled-parts")
    relations = (
        filter_by_parent_kind(parents, "relation")
        .join(nodes_and_ways, ELEMENT_KEY)
        .selectExpr(*TILE_KEY, *PARENT_AS_ELEMENT)
    )
    relations = materialize(relations.distinct(), "tiled-relations")

    def get_children(tiled_parents: DataFrame, kind: str) -> DataFrame:
        children = filter_by_parent_kind(parents, kind).join(
            tiled_parents.toDF(*TILE_KEY, *PARENT_KEY), PARENT_KEY
        )
        return children.select(*TILE_KEY, *ELEMENT_KEY)

    members = materialize(
        get_children(relations, "relation").distinct(), "tiled-members"
    )
    way_nodes = get_children(
        filter_by_kind(nodes_and_ways.union(members), "way").distinct(), "way"
    )
    assignments = (
        nodes_and_ways.union(relations)
        .selectExpr("*", "true AS is_inside")
        .union(members.union(way_nodes).selectExpr("*", "false"))
        .groupBy(*TILE_KEY, *ELEMENT_KEY)
        .agg(bool_or("is_inside").alias("is_inside"))
    )
    return elements.join(assignments, ELEMENT_KEY, "left").fillna(False, ["is_inside"])
