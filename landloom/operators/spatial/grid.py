"""Clip lines and polygons to a square grid and compute length and coverage per cell.

Polygons are never replicated to the cells they cover. Their edges are split into per-cell segments,
weighted +1 if the polygon lies above the segment and -1 if below. The sum of the weights below a
point is then the number of polygons covering it. Each cell therefore needs only its own segments
and a *bottom edge* that sums all segments below it, computed as a running total per grid column.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, sign

from landloom.functions.arrays import bound
from landloom.functions.geometry import signed_area
from landloom.runtime import (
    arrow_batch_udf,
    prevent_filter_pushdown,
    join_lookup,
    materialize,
)

CELL_KEY = ["cell_x", "cell_y"]

# Tolerance, in metres or square metres, for rounding error where an edge passes through a corner.
_EPSILON = 1e-8

# Dense cells are split into vertical strips, roughly one per this many segments.
_PIECES_PER_STRIP = 256

_MAX_CUTS_PER_CHUNK = 1 << 20


def compute_length_by_cell(lines: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Sum multiline ``geometry`` length as ``line_m`` per cell and ``key``; overlaps count in full."""
    parts = lines.selectExpr(key, "explode(geometry) AS line", "1 AS weight")
    grouped = _clip_to_cells(parts, key, cell_size).groupBy(*CELL_KEY, key)
    totals = grouped.agg(expr("sum(hypot(x1 - x0, y1 - y0)) AS line_m"))
    return totals.filter(col("line_m") > _EPSILON)


def compute_coverage_by_cell(
    polygons: DataFrame, key: str, cell_size: float
) -> DataFrame:
    """Compute ``covered_m2``, the union area of multipolygon ``geometry``, per cell and ``key``."""
    rings = polygons.selectExpr(key, "explode(geometry) AS rings")
    rings = rings.selectExpr(key, "posexplode(rings) AS (ring_no, line)")
    weight = (sign(signed_area("line")) * expr("IF(ring_no = 0, 1, -1)")).cast("int")
    segments = materialize(
        _clip_to_cells(rings.withColumn("weight", weight), key, cell_size), "pieces"
    )

    group_cols = [*CELL_KEY, key]
    segment_cols = ["x0", "y0", "x1", "y1"]
    merged = segments.unionByName(
        _build_bottom_edges(segments, key, cell_size)
    ).groupBy(*group_cols, *segment_cols)
    merged = merged.agg(F.sum("weight").alias("weight")).filter(
        "weight != 0 AND x0 != x1"
    )
    strip_counts = merged.groupBy(group_cols).agg(
        expr(f"ceil(count(*) / {_PIECES_PER_STRIP}) AS n_strips")
    )
    first, last = (f"floor({func}(x0, x1) / width)" for func in ("least", "greatest"))
    strips = (
        join_lookup(merged, strip_counts, group_cols)
        .withColumn("width", cell_size / col("n_strips"))
        .withColumn("strip", expr(f"explode(sequence({first}, {last}))"))
        .withColumn("left", expr("greatest(least(x0, x1), strip * width)"))
        .withColumn("right", expr("least(greatest(x0, x1), (strip + 1) * width)"))
        .filter("left < right")
    )
    y_exprs = (
        f"y0 + (y1 - y0) * ({x} - x0) / (x1 - x0) AS y_{x}" for x in ("left", "right")
    )
    clipped = (
        f"struct(left, right, {', '.join(y_exprs)}, weight * sign(x1 - x0) AS weight)"
    )
    strip_segments = strips.groupBy(*group_cols, "strip").agg(
        expr(f"collect_list({clipped}) AS pieces")
    )
    areas = strip_segments.withColumn(
        "area", _compute_covered_areas("pieces", lit(float(cell_size)))
    ).groupBy(group_cols)
    totals = areas.agg(
        least(F.sum("area"), lit(float(cell_size) ** 2)).alias("covered_m2")
    )
    return totals.filter(col("covered_m2") > _EPSILON)


def _clip_to_cells(lines: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Split lines into per-cell segments from ``x0, y0`` to ``x1, y1``, relative to the cell origin.

    Segments are oriented to start at their smaller endpoint; reversing one negates its ``weight``.
    """
    step = f"{float(cell_size)!r}d"

    def explode_pairs_sql(points: str) -> str:
        pairs = "arrays_zip(slice(all, 1, size(all) - 1), slice(all, 2, size(all)))"
        return f"inline({bound('all', points, pairs)}) AS (p, q)"

    def crossings_sql(axis: str) -> str:
        first = f"floor(least(a.{axis}, b.{axis}) / {step}) + 1"
        last = f"ceil(greatest(a.{axis}, b.{axis}) / {step}) - 1"
        offset = f"(n * {step} - a.{axis})"
        delta = f"(b.{axis} - a.{axis})"
        coords = {
            dim: f"a.{dim} + (b.{dim} - a.{dim}) * {offset} / {delta}" for dim in "xy"
        }
        coords[axis] = f"n * {step}"
        point = f"named_struct('t', {offset} / {delta}, 'x', {coords['x']}, 'y', {coords['y']})"
        return f"transform(IF({first} <= {last}, sequence({first}, {last}), array()), n -> {point})"

    start, end = (
        f"array(struct({t}d AS t, {vertex}.x, {vertex}.y))"
        for t, vertex in enumerate("ab")
    )
    points = f"concat({start}, sort_array(concat({crossings_sql('x')}, {crossings_sql('y')})), {end})"
    cell_exprs = (
        f"floor((p.{axis} + q.{axis}) / 2 / {step}) AS cell_{axis}" for axis in "xy"
    )
    endpoint_exprs = (
        f"{point}.{axis} - cell_{axis} * {step} AS {axis}{n}"
        for n, point in enumerate("pq")
        for axis in "xy"
    )
    return (
        prevent_filter_pushdown(lines)
        .selectExpr(key, "weight", explode_pairs_sql("line"))
        .selectExpr(
            key,
            "IF(p < q, weight, -weight) weight",
            "least(p, q) a",
            "greatest(p, q) b",
        )
        .selectExpr(key, "weight", explode_pairs_sql(points))
        .selectExpr("*", *cell_exprs)
        .selectExpr(*CELL_KEY, key, *endpoint_exprs, "weight")
    )


def _build_bottom_edges(segments: DataFrame, key: str, cell_size: float) -> DataFrame:
    """Build segments along each cell's bottom edge that sum all segments lower in the grid column.

    From left to right, a segment adds its weight at its start and subtracts it at its end. These
    deltas cancel along a ring, except where it leaves the cell.
    """
    endpoints = "array(struct(x0 AS x, weight), struct(x1 AS x, -weight AS weight))"
    deltas = segments.selectExpr(*CELL_KEY, key, f"inline({endpoints})").filter(
        col("x") < cell_size
    )
    deltas = (
        deltas.groupBy(*CELL_KEY, key, "x")
        .agg(F.sum("weight").alias("step"))
        .filter("step != 0")
    )
    window = f"OVER (PARTITION BY {key}, cell_x, x ORDER BY cell_y)"
    return (
        deltas.selectExpr(
            "*", f"sum(step) {window} AS weight", f"lead(cell_y) {window} AS last"
        )
        .filter("weight != 0")
        .withColumn("cell_y", expr("explode(sequence(cell_y + 1, last))"))
        .selectExpr(
            *CELL_KEY,
            key,
            "x AS x0",
            "0d AS y0",
            f"{float(cell_size)!r}d AS x1",
            "0d y1",
            "weight",
        )
    )


@arrow_batch_udf("double")
def _compute_covered_areas(strips: pa.Array, heights: pa.Array) -> pa.Array:
    """Compute the area of each strip where the segments below have a positive total weight."""
    sizes = strips.value_lengths().to_numpy().astype(np.int64)
    areas = [np.zeros(0)]
    chunk_ids = np.cumsum(sizes**2) // _MAX_CUTS_PER_CHUNK
    for start, stop in itertools.pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(chunk_ids)]
    ):
        columns = [
            column.to_numpy() for column in strips[start:stop].flatten().flatten()
        ]
        strip = np.repeat(np.arange(stop - start), sizes[start:stop])
        areas.append(_sweep(strip, *columns, heights[0].as_py()))
    return pa.array(np.concatenate(areas))


def _sweep(
    strip: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    y_left: np.ndarray,
    y_right: np.ndarray,
    weight: np.ndarray,
    height: float,
) -> np.ndarray:
    """Split strips into slabs in which no segments end or cross, and sum the covered trapezoids."""
    edges, edge_idx = np.unique(
        np.tile(strip, 2) + 1j * np.append(left, right), return_inverse=True
    )
    first_slab = edge_idx[: len(strip)]
    counts = edge_idx[len(strip) :] - edge_idx[: len(strip)]
    segment = np.repeat(np.arange(len(strip)), counts)
    slab = np.arange(len(segment)) + np.repeat(
        first_slab - np.cumsum(counts) + counts, counts
    )
    x = np.stack([edges.imag[slab], edges.imag[slab + 1]])
    y = y_left[segment] + ((y_right - y_left) / (right - left))[segment] * (
        x - left[segment]
    )
    width = x[1] - x[0]
    areas = np.zeros(strip[-1] + 1)
    while len(segment):
        order = np.lexsort((y.sum(axis=0), slab))
        segment = segment[order]
        width = width[order]
        y = y[:, order]
        slab = np.unique(slab[order], return_inverse=True)[1]
        is_top = np.append(slab[1:] != slab[:-1], True)
        gap = np.where(is_top, height, np.roll(y, -1, axis=1)) - y

        # If adjacent segments cross within a slab, split it at the crossing nearest its centre.
        crossed = np.flatnonzero((gap.min(axis=0) < -_EPSILON) & ~is_top)
        fractions = gap[0, crossed] / (gap[0, crossed] - gap[1, crossed])
        split_at = np.zeros(slab[-1] + 1)
        central_last = np.argsort(-abs(fractions - 0.5))
        split_at[slab[crossed[central_last]]] = fractions[central_last]
        cum_weight = np.cumsum(weight[segment])
        is_covered = cum_weight - np.append(0, cum_weight[is_top])[slab] > 0
        done = is_covered & (split_at[slab] == 0)
        needs_split = split_at[slab] > 0
        areas += np.bincount(
            strip[segment[done]], (width * gap.mean(axis=0))[done], len(areas)
        )

        fraction = split_at[slab[needs_split]]
        y = y[:, needs_split]
        y_split = y[0] + (y[1] - y[0]) * fraction
        y = np.block([[y[0], y_split], [y_split, y[1]]])
        width = np.append(
            width[needs_split] * fraction, width[needs_split] * (1 - fraction)
        )
        segment = np.tile(segment[needs_split], 2)
        slab = np.append(2 * slab[needs_split], 2 * slab[needs_split] + 1)
    return areas
