"""Point-in-polygon join using equi-joins and winding numbers summed over each polygon's edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from landloom.functions.geometry import (
    area,
    bounding_box,
    length,
    segment_intersects_box_sql,
    cross_product_sql,
)
from landloom.operators.spatial import point_tree
from landloom.runtime import prevent_filter_pushdown, materialize_with_metric

# Grid cell sizes are 16 metres, 64 metres, and so on.
_MIN_CELL_SIZE = 16
_GRID_RATIO = 4

# A polygon is sparse if it exceeds this extent and fills less than this fraction of its bounding box.
_SPARSE_EXTENT_METRES = 2000
_SPARSE_FILL_RATIO = 0.05

_EDGE_COLUMNS = ["polygon_id", "a", "b", "west"]


def _winding_sql(x: str, y: str) -> str:
    """Build SQL for how edge ``a`` to ``b`` crosses an eastward ray: 1 up, -1 down, otherwise 0."""
    cross_product = cross_product_sql("a", "b", f"named_struct('x', {x}, 'y', {y})")
    return f"""int(a.y <= {y} AND {y} < b.y AND {cross_product} > 0)
             - int(b.y <= {y} AND {y} < a.y AND {cross_product} < 0)"""


def _intersects_box_sql(
    left: str, bottom: str, right: str, top: str, over: str = ""
) -> str:
    """Build aggregate SQL testing whether a polygon's edges intersect a box or enclose a corner."""
    edge_intersects = segment_intersects_box_sql(left, bottom, right, top)
    return f"bool_or({edge_intersects}) {over} OR sum({_winding_sql(left, bottom)}) {over} > 0 AS meets"


def points_in_polygons(
    points: DataFrame,
    shapes: DataFrame,
    key: Sequence[str],
    fanout: int = point_tree.FANOUT,
) -> DataFrame:
    """Return distinct ``point_id`` and shape ``key`` pairs where the point is in or on a polygon.

    ``points`` has a unique ``point_id`` and ``x, y``. ``shapes`` has the ``key`` columns and a
    ``geometry`` of polygons with anticlockwise shells and clockwise holes.
    """
    extent = "greatest(max_x - min_x, max_y - min_y)"
    is_sparse = expr(f"{extent} > {_SPARSE_EXTENT_METRES}") & (
        area("array(rings)")
        < expr(f"{_SPARSE_FILL_RATIO} * (max_x - min_x) * (max_y - min_y)")
    )
    target_size = f"pow({_GRID_RATIO}, ceil(log({_GRID_RATIO}, {extent} / 2)))"
    cell_size = when(is_sparse, 0).otherwise(
        expr(f"greatest({target_size}, {_MIN_CELL_SIZE})")
    )
    mean_edge_length = greatest(length("rings") / size(flatten("rings")), lit(1e-6))
    polygons, cell_sizes = materialize_with_metric(
        prevent_filter_pushdown(shapes.select(*key, "geometry"))
        .select(*key, explode("geometry").alias("rings"))
        .withColumns(
            {**bounding_box("rings[0]"), "polygon_id": monotonically_increasing_id()}
        )
        .withColumns({"cell_size": cell_size, "band_height": mean_edge_length}),
        "polygons",
        "collect_set(cell_size)",
    )
    pairs = _join_by_grid(
        points, polygons.filter("cell_size > 0"), sorted(set(cell_sizes) - {0})
    )
    if 0 in cell_sizes:
        pairs = pairs.union(
            _join_by_tree(points, polygons.filter("cell_size = 0"), fanout)
        )
    return pairs.join(polygons, "polygon_id").select("point_id", *key).distinct()


def _explode_edges(polygons: DataFrame) -> DataFrame:
    return (
        polygons.selectExpr(
            "polygon_id", "band_height", "min_x AS west", "explode(rings) AS ring"
        )
        .selectExpr(
            "*", "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (a, b)"
        )
        .filter("b IS NOT NULL")
    )


def _join_by_grid(
    points: DataFrame, polygons: DataFrame, cell_sizes: list[float]
) -> DataFrame:
    """Join points to compact polygons, for which the bounding box is an effective filter.

    Each polygon is indexed at a grid resolution where it spans at most nine cells, so it joins
    only to nearby points regardless of its size. Its edges are bucketed into horizontal bands
    about one edge length high, and each point is tested only against the edges in its band.
    """

    def explode_buckets_sql(low: str, high: str, step: str) -> str:
        return f"explode(sequence(floor({low} / {step}), floor({high} / {step})))"

    cell_exprs = (
        f"{explode_buckets_sql(f'min_{axis}', f'max_{axis}', 'cell_size')} cell_{axis}"
        for axis in "xy"
    )
    candidates = (
        points.withColumn("cell_size", explode(lit(cell_sizes).cast("array<double>")))
        .selectExpr(
            "*", *(f"floor({axis} / cell_size) AS cell_{axis}" for axis in "xy")
        )
        .join(polygons.selectExpr("*", *cell_exprs), ["cell_size", "cell_x", "cell_y"])
        .filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
        .selectExpr(
            "point_id", "polygon_id", "x", "y", "floor(y / band_height) AS band"
        )
    )
    edges = _explode_edges(polygons).selectExpr(
        *_EDGE_COLUMNS, f"{explode_buckets_sql('a.y', 'b.y', 'band_height')} AS band"
    )
    return (
        candidates.join(edges, ["polygon_id", "band"])
        .groupBy("point_id", "polygon_id")
        .agg(expr(_intersects_box_sql("x", "y", "x", "y")))
        .filter("meets")
        .select("point_id", "polygon_id")
    )


def _join_by_tree(points: DataFrame, polygons: DataFrame, fanout: int) -> DataFrame:
    """Join points to sparse polygons, such as rivers, whose bounding boxes match too many points.

    The edges traverse an R-tree of the points, expanding only the boxes their polygon intersects.
    """
    tree = point_tree.build_point_tree(
        points.withColumnRenamed("point_id", "place_id"), fanout
    )
    edge_filter = """max_x >= west AND min_x <= greatest(a.x, b.x)
        AND max_y >= least(a.y, b.y) AND min_y <= greatest(a.y, b.y)"""
    intersects_box = _intersects_box_sql(
        "min_x", "min_y", "max_x", "max_y", "OVER (PARTITION BY polygon_id, box_no)"
    )
    boxes = tree.enter(_explode_edges(polygons).select(_EDGE_COLUMNS)).filter(
        edge_filter
    )
    for level in tree.below:
        intersecting = boxes.selectExpr(
            *_EDGE_COLUMNS, "box_no AS parent", intersects_box
        ).filter("meets")
        boxes = intersecting.join(level, "parent").filter(edge_filter)
    return (
        boxes.selectExpr(*_EDGE_COLUMNS, "min_x AS x", "min_y AS y")
        .groupBy("polygon_id", "x", "y")
        .agg(expr(_intersects_box_sql("x", "y", "x", "y")))
        .filter("meets")
        .join(points, ["x", "y"])
        .select("point_id", "polygon_id")
    )
