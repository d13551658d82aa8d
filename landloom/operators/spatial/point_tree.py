"""A packed R-tree of points, stored as one DataFrame per level.

Points are sorted along a Z-order curve and packed recursively into bounding boxes of ``FANOUT``
entries. A query descends with one equi-join per level and prunes boxes that cannot affect its
result. Boxes hold the same number of points regardless of density, so queries cost little more in
dense areas than in sparse ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom.functions.geometry import bounding_box, z_order
from landloom.model import BOUNDS_COLUMNS
from landloom.operators.ranking import number_rows

FANOUT = 16

# Approximate limit on the number of boxes in the segment directory, regardless of segment count.
MAX_DIRECTORY_BOXES = 1 << 18

# Maps each box column to the aggregate function that computes it from the points in the box.
BOX_AGGREGATES = {
    "min_x": "min",
    "min_y": "min",
    "max_x": "max",
    "max_y": "max",
    "n_places": "sum",
    "place_id": "min",
}


class PointTree(NamedTuple):
    """The ``top`` level and those ``below``, with ``box_no, parent`` and :data:`BOX_AGGREGATES`.

    The last level holds the leaves, each aggregating all points with identical coordinates.
    """

    top: DataFrame
    below: list[DataFrame]
    last_top_box: int

    def enter(self, queries: DataFrame, how: str = "inner") -> DataFrame:
        """Join each query row to the few top-level boxes of a single tree."""
        box_numbers = f"explode(sequence(0L, {self.last_top_box})) AS box_no"
        return queries.selectExpr("*", box_numbers).join(self.top, "box_no", how)


def build_point_tree(
    points: DataFrame, fanout: int = FANOUT, group_cols: Sequence[str] = ()
) -> PointTree:
    """Build a tree from ``place_id, x, y``, or one tree per group if ``group_cols`` is given."""
    locations = points.groupBy(*group_cols, "x", "y").agg(
        expr("count(*) AS n_places"), F.min("place_id").alias("place_id")
    )
    with_z_order = locations.withColumn("z", z_order("x", "y"))
    locations, n_locations = number_rows(
        with_z_order, [*group_cols, "z", "x", "y"], "box_no"
    )
    bounds = [
        f"{axis} AS {prefix}_{axis}" for prefix in ("min", "max") for axis in "xy"
    ]
    leaves = locations.selectExpr(
        *group_cols, "box_no", *bounds, "n_places", "place_id"
    )
    return _build_tree_from_leaves(
        leaves, n_locations, BOX_AGGREGATES, fanout, group_cols
    )


def build_segment_index(
    segments: DataFrame, group_cols: Sequence[str], fanout: int = FANOUT
) -> tuple[DataFrame, DataFrame]:
    """Assign distinct ``a`` to ``b`` segments a ``block``; return them and a block directory.

    A block holds about ``fanout ** 3`` segments that are consecutive in Z-order. The directory
    covers each block with several bounding boxes, separately for each ``group_cols`` group.
    """
    with_z_order = segments.withColumn(
        "z", z_order("(a.x + b.x) / 2", "(a.y + b.y) / 2")
    )
    numbered, n_segments = number_rows(
        with_z_order, [*group_cols, "z", "a", "b"], "place"
    )
    segments_per_box = max(-(-n_segments // MAX_DIRECTORY_BOXES), fanout)
    box_no = f"(place - 1) DIV {segments_per_box}"
    packed = numbered.withColumn(
        "block", expr(f"{box_no} DIV {-(-(fanout**3) // segments_per_box)}")
    )
    boxes = packed.withColumns(bounding_box("array(a, b)")).groupBy(
        *group_cols, "block", expr(box_no)
    )
    directory = boxes.agg(
        *(expr(f"{BOX_AGGREGATES[name]}({name}) AS {name}") for name in BOUNDS_COLUMNS)
    )
    return packed.drop("z", "place"), directory.select(
        *group_cols, "block", *BOUNDS_COLUMNS
    )


def _build_tree_from_leaves(
    leaves: DataFrame,
    n_leaves: int,
    aggregates: Mapping[str, str],
    fanout: int,
    group_cols: Sequence[str],
) -> PointTree:
    """Build a tree from leaves whose ``box_no`` is numbered from 1."""
    max_group_size = n_leaves
    if group_cols and n_leaves:
        [max_group_size] = (
            leaves.groupBy(*group_cols).count().agg(F.max("count")).first()
        )
    levels = [leaves.withColumn("box_no", col("box_no") - 1)]
    agg_exprs = [expr(f"{func}({name}) AS {name}") for name, func in aggregates.items()]
    while (leaves_per_box := fanout ** len(levels)) < max_group_size:
        boxes = levels[0].groupBy(
            *group_cols, expr(f"box_no DIV {leaves_per_box} AS box_no")
        )
        levels.append(boxes.agg(*agg_exprs))
    top, *below = (
        level.selectExpr("*", f"box_no DIV {fanout} AS parent")
        for level in levels[::-1]
    )
    return PointTree(top, below, max(n_leaves - 1, 0) // fanout ** len(below))
