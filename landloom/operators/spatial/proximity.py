"""Exact nearest-neighbour and radius searches using top-down traversal of a ``point_tree``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr
from pyspark.sql.types import StructType

from landloom.model import BOUNDS_COLUMNS
from landloom.operators.spatial.boxes import BoxTree
from landloom.operators.spatial.point_tree import (
    BOX_AGGREGATES,
    FANOUT,
    build_point_tree,
    build_segment_index,
)
from landloom.runtime import salt_join_inputs, materialize, repartition_for_parsing

# Segment blocks with more searches than this are replicated across tasks to reduce skew.
_SEARCHES_PER_COPY = 20_000


def _norm_sql(dx: str, dy: str) -> str:
    # Every operation is monotonic, so box distances bound place distances even after rounding.
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


_AXIS_DISTANCES = [
    f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in "xy"
]
_NEAR_SIDE_DISTANCES = [
    f"least(abs({axis} - min_{axis}), abs({axis} - max_{axis}))" for axis in "xy"
]
_FAR_SIDE_DISTANCES = [
    f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in "xy"
]

# MIN_DISTANCE_SQL and MAX_DISTANCE_SQL bound the distance to any place in a bounding box. Each
# side of the box touches a place, so at least one place is within _MINMAX_DISTANCE_SQL.
MIN_DISTANCE_SQL = _norm_sql(*_AXIS_DISTANCES)
MAX_DISTANCE_SQL = _norm_sql(*_FAR_SIDE_DISTANCES)
_MINMAX_DISTANCE_SQL = f"least({_norm_sql(_NEAR_SIDE_DISTANCES[0], _FAR_SIDE_DISTANCES[1])}, {_norm_sql(_FAR_SIDE_DISTANCES[0], _NEAR_SIDE_DISTANCES[1])})"


def find_nearest_place(
    probes: DataFrame, places: DataFrame, fanout: int = FANOUT
) -> DataFrame:
    """Return ``probe_id, place_id, distance`` for each probe's nearest place, at any distance.

    ``probes`` has a unique ``probe_id`` and ``x, y``; ``places`` has ``place_id, x, y``. Ties are
    broken by the smallest id. ``place_id`` and ``distance`` are null if ``places`` is empty.
    """
    tree = build_point_tree(places, fanout)
    boxes = tree.enter(
        probes.selectExpr("probe_id", "x", "y", "double('inf') AS bound"), "left"
    )
    for level in tree.below:
        candidates = _tighten_bound(boxes, "probe_id").filter(
            f"{MIN_DISTANCE_SQL} <= bound"
        )
        parents = candidates.selectExpr(
            "probe_id", "x", "y", "bound", "box_no AS parent"
        )
        boxes = parents.join(level, "parent").filter(f"{MIN_DISTANCE_SQL} <= bound")
    nearest = expr(
        f"min(struct(nvl2(place_id, {MIN_DISTANCE_SQL}, NULL) AS distance, place_id)) AS hit"
    )
    return (
        boxes.groupBy("probe_id")
        .agg(nearest)
        .select("probe_id", "hit.place_id", "hit.distance")
    )


def find_nearest_segments(
    probes: DataFrame, segments: DataFrame, fanout: int = FANOUT
) -> DataFrame:
    """Return ``probe_id, kind, distance, owner`` for each probe's nearest segment of each kind.

    ``segments`` has a low-cardinality ``kind``, an ``owner``, and the endpoints ``a, b``.
    Each probe is routed in a single pass to only the blocks that may contain its nearest segment,
    and each block returns one row per probe.
    """
    undirected = segments.selectExpr(
        "kind", "owner", "least(a, b) AS a", "greatest(a, b) AS b"
    )
    deduplicated = undirected.groupBy("kind", "a", "b").agg(
        F.min("owner").alias("owner")
    )
    indexed_segments, block_index = build_segment_index(deduplicated, ["kind"], fanout)
    candidates = _visits(probes.select("probe_id", "x", "y"), block_index)
    block_key = ["kind", "block"]
    salt_counts = candidates.groupBy(block_key).agg(
        expr(f"ceil(count(*) / {_SEARCHES_PER_COPY}) AS n_lanes")
    )
    salted_inputs = salt_join_inputs(
        candidates, indexed_segments, broadcast(salt_counts), ["probe_id"]
    )
    searches, blocks = (df.groupBy(*block_key, "lane") for df in salted_inputs)
    schema = StructType(
        [*candidates["probe_id", "kind"].schema, indexed_segments.schema["owner"]]
    )
    matches = searches.cogroup(blocks).applyInArrow(
        _search_block, schema.add("distance", "double")
    )
    nearest = expr("min(struct(distance, owner)) AS hit")
    return (
        matches.groupBy("probe_id", "kind")
        .agg(nearest)
        .select("probe_id", "kind", "hit.*")
    )


def _visits(probes: DataFrame, block_index: DataFrame) -> DataFrame:
    """Pair each probe with every ``block`` that may contain its nearest segment of each ``kind``."""
    broadcast_index = probes.sparkSession.sparkContext.broadcast(block_index.toArrow())

    def find_candidate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        kinds = broadcast_index.value["kind"]
        kind_indexes = [
            broadcast_index.value.filter(pc.equal(kinds, kind))
            for kind in kinds.unique().drop_null()
        ]
        trees = [
            _tree(*np.split(_columns_to_numpy(kind_index, *BOUNDS_COLUMNS), 2))
            for kind_index in kind_indexes
        ]
        for batch in filter(len, batches):
            for kind_index, tree in zip(kind_indexes, trees):
                block_ids, matches = kind_index["block"].to_numpy(), tree.nearest(
                    _columns_to_numpy(batch, "x", "y")
                )
                pair_keys = [
                    np.unique(block_ids[box_idx] * len(batch) + probe_idx)
                    for probe_idx, box_idx in matches
                ]
                candidate_blocks, probe_idx = np.divmod(
                    np.unique(np.concatenate(pair_keys)), len(batch)
                )
                kind = pa.repeat(kind_index["kind"][0], len(probe_idx))
                columns = [
                    *batch.take(probe_idx).columns,
                    kind,
                    pa.array(candidate_blocks),
                ]
                yield pa.record_batch(columns, [*batch.column_names, "kind", "block"])

    schema = StructType([*probes.schema, *block_index["kind", "block"].schema])
    candidates = materialize(
        repartition_for_parsing(probes).mapInArrow(find_candidate_blocks, schema),
        "visits",
    )
    broadcast_index.destroy()
    return candidates


def _search_block(searches: pa.Table, segments: pa.Table) -> pa.Table:
    """Find the nearest of ``segments`` for each probe, breaking ties by the smallest owner."""
    segments = segments.sort_by("owner")
    a, b = np.split(
        _columns_to_numpy(segments.flatten(), "a.x", "a.y", "b.x", "b.y"), 2
    )
    points = _columns_to_numpy(searches, "x", "y")
    nearest = np.full(len(searches), complex(np.inf))
    for probe_idx, segment_idx in _tree(np.minimum(a, b), np.maximum(a, b)).nearest(
        points
    ):
        # NumPy orders complex numbers by real part (distance), then imaginary part (segment index).
        np.minimum.at(
            nearest,
            probe_idx,
            _compute_segment_distances(
                points[:, probe_idx], a[:, segment_idx], b[:, segment_idx]
            )
            + 1j * segment_idx,
        )
    owners = segments["owner"].take(nearest.imag.astype(np.int64))
    matches = searches.select(["probe_id", "kind"]).append_column("owner", owners)
    return matches.append_column("distance", pa.array(nearest.real))


def _compute_segment_distances(
    points: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    direction = b - a
    from_a = points - a
    from_b = points - b
    with np.errstate(invalid="ignore"):
        perpendicular_distance = abs(
            direction[0] * from_a[1] - direction[1] * from_a[0]
        ) / np.hypot(*direction)
    is_past_endpoint = [
        (from_a * direction).sum(axis=0) <= 0,
        (from_b * direction).sum(axis=0) >= 0,
    ]
    return np.select(
        is_past_endpoint, [np.hypot(*from_a), np.hypot(*from_b)], perpendicular_distance
    )


def _columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> np.ndarray:
    return np.stack([np.asarray(table[name], dtype=float) for name in names])


def _tree(low: np.ndarray, high: np.ndarray) -> BoxTree:
    x, y = (low + high) / 2
    return BoxTree(np.vstack([low, -high]), np.zeros(len(x), int), x + 1j * y)


def count_places_within(
    probes: DataFrame, places: DataFrame, radius: float, fanout: int = FANOUT
) -> DataFrame:
    """Count the places within ``radius`` of each probe, by kind.

    Returns ``probe_id, kind, n_places, distance``, where ``distance`` is to the nearest place.
    ``places`` has distinct ``place_id, kind`` pairs with ``x, y``. A small tree is built per kind
    and map tile. Boxes entirely within the radius can be counted without visiting their children.
    """
    if not radius > 0:
        raise ValueError("the radius must be positive")
    # Tiles are slightly wider than the diameter, so a probe's four nearest cover its search circle.
    radius_sql = f"{float(radius)!r}d"
    tile_size_sql = f"{radius * 2.000001!r}d"
    partition_cols = ["tile_x", "tile_y", "kind"]
    tiled_places = places.selectExpr(
        "*", *(f"floor({axis} / {tile_size_sql}) AS tile_{axis}" for axis in "xy")
    )
    trees = build_point_tree(tiled_places, fanout, partition_cols)

    min_tile_exprs = {axis: f"floor({axis} / {tile_size_sql} - 0.5)" for axis in "xy"}
    tile_exprs = (
        f"explode(array({min_tile}, {min_tile} + 1)) AS tile_{axis}"
        for axis, min_tile in min_tile_exprs.items()
    )
    searches = probes.selectExpr(
        "probe_id", "x", "y", f"{radius_sql} AS bound", *tile_exprs
    )
    boxes = searches.join(trees.top, ["tile_x", "tile_y"])
    is_child = " AND ".join(
        ["child.parent = box_no", *(f"child.{key} = {key}" for key in partition_cols)]
    )
    join_condition = expr(
        f"{is_child} AND ({MIN_DISTANCE_SQL} <= bound OR {MAX_DISTANCE_SQL} > {radius_sql})"
    )
    child_or_self = {
        name: coalesce(f"child.{name}", name) for name in ("box_no", *BOX_AGGREGATES)
    }
    for level in trees.below:
        boxes = (
            _tighten_bound(
                boxes.filter(f"{MIN_DISTANCE_SQL} <= {radius_sql}"), "probe_id, kind"
            )
            .join(level.selectExpr("struct(*) AS child"), join_condition, "left")
            .withColumns(child_or_self)
            .drop("child")
        )
    return (
        boxes.filter(f"{MIN_DISTANCE_SQL} <= {radius_sql}")
        .groupBy("probe_id", "kind")
        .agg(
            expr("sum(n_places) AS n_places"),
            expr(f"min({MIN_DISTANCE_SQL}) AS distance"),
        )
    )


def _tighten_bound(boxes: DataFrame, partition_by: str) -> DataFrame:
    """Tighten ``bound``, the upper bound on the distance to the nearest place."""
    upper_bound_sql = f"min({_MINMAX_DISTANCE_SQL}) OVER (PARTITION BY {partition_by})"
    return boxes.withColumn("bound", expr(f"least(bound, {upper_bound_sql})"))
