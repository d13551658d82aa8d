"""Planar measures and ring validation for geometry stored as nested arrays of ``struct<x, y>``."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom.functions.arrays import bound
from landloom.model import Box


def round_measure(measure: Column) -> Column:
    """Round a length or area to the six decimal places stored in layers."""
    return F.round(measure, 6)


def cross_product_sql(a: str, b: str, c: str) -> str:
    """Build SQL for twice a triangle's signed area, positive if ``c`` is left of ``a -> b``."""
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _array_sum_sql(values: str, name: str, term: str) -> str:
    return f"aggregate({values}, 0d, (total, {name}) -> total + {term})"


def _sum_segments_sql(line: str, term: str) -> str:
    """Build SQL that sums ``term`` over a line's segments, each from ``v[i - 1]`` to ``v[i]``."""
    total = _array_sum_sql("sequence(1, size(v) - 1)", "i", term)
    return bound("v", line, f"IF(size(v) < 2, 0d, {total})")


def _length_sql(line: str) -> str:
    return _sum_segments_sql(
        line, "sqrt(pow(v[i].x - v[i - 1].x, 2) + pow(v[i].y - v[i - 1].y, 2))"
    )


def _signed_area_sql(ring: str) -> str:
    # Use a triangle fan from the first vertex; multiplying raw northings would lose precision.
    return (
        _sum_segments_sql(ring, cross_product_sql("v[0]", "v[i - 1]", "v[i]")) + " / 2"
    )


def line_length(line: str) -> Column:
    """Return the unrounded length of a line."""
    return expr(_length_sql(line))


def signed_area(ring: str) -> Column:
    """Return the unrounded signed area of a ring, positive if counterclockwise."""
    return expr(_signed_area_sql(ring))


def length(lines: str) -> Column:
    """Return the total length of an array of lines."""
    return round_measure(expr(_array_sum_sql(lines, "part", _length_sql("part"))))


def perimeter(polygons: str) -> Column:
    """Return the total perimeter of an array of polygons, including holes."""
    return length(f"flatten({polygons})")


def area(polygons: str) -> Column:
    """Return the total area of an array of polygons minus holes, regardless of winding order."""
    ring_areas = f"transform(rings, (ring, n) -> IF(n = 0, 1, -1) * abs({_signed_area_sql('ring')}))"
    total = _array_sum_sql(
        polygons, "rings", _array_sum_sql(ring_areas, "part", "part")
    )
    return round_measure(expr(total))


def bounding_box(points: str) -> dict[str, Column]:
    """Return ``min_x, min_y, max_x, max_y`` columns for an array of points; null if it is empty."""
    return {
        f"{agg}_{axis}": expr(f"array_{agg}({points}.{axis})")
        for agg in ("min", "max")
        for axis in "xy"
    }


def bounds_intersect(box: Box) -> Column:
    """Check whether the :func:`bounding_box` columns overlap or touch ``box``."""
    overlaps_x = (col("min_x") <= box.right) & (col("max_x") >= box.left)
    return overlaps_x & (col("min_y") <= box.top) & (col("max_y") >= box.bottom)


def segment_intersects_box_sql(left: str, bottom: str, right: str, top: str) -> str:
    """Build SQL that checks whether the segment from ``a`` to ``b`` intersects or touches a box."""
    orientations = ", ".join(
        cross_product_sql("a", "b", f"named_struct('x', {x}, 'y', {y})")
        for x in (left, right)
        for y in (bottom, top)
    )
    return f"""least(a.x, b.x) <= {right} AND greatest(a.x, b.x) >= {left}
        AND least(a.y, b.y) <= {top} AND greatest(a.y, b.y) >= {bottom}
        AND least({orientations}) <= 0 AND greatest({orientations}) >= 0"""


def segment_intersects_box(box: Box) -> Column:
    """Check whether the segment between columns ``a`` and ``b`` intersects or touches ``box``."""
    return expr(
        segment_intersects_box_sql(
            *(f"double('{float(edge)!r}')" for edge in astuple(box))
        )
    )


def z_order(x: str, y: str) -> Column:
    """Return a Z-order (Morton) sort key that clusters nearby points, at 1/64 metre resolution."""

    def spread_bits(metres: str) -> str:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(floor({metres} * 64) & {2**31 - 1}), 4, 10))"

    return expr(f"2 * {spread_bits(x)} + {spread_bits(y)}")


def canonical_ring(ring: str) -> Column:
    """Normalize a valid ring to run counterclockwise from its smallest vertex."""
    rotated = bound(
        "start",
        "int(array_position(r, array_min(r)))",
        "concat(slice(r, start, size(r) - start), slice(r, 1, start))",
    )
    # The smallest vertex is convex, so its cross product determines the winding order.
    oriented = (
        f"IF({cross_product_sql('s[0]', 's[1]', 's[size(s) - 2]')} > 0, s, reverse(s))"
    )
    return expr(bound("r", ring, bound("s", rotated, oriented)))


def is_valid_short_ring(ring: str) -> Column:
    """Check that a closed ring without consecutive duplicates neither crosses nor touches itself.

    Compares all pairs of segments, so it is only suitable for rings of a few dozen vertices.
    """
    a = "v[i]"
    b = "v[i + 1]"
    c = "v[j]"
    d = "v[j + 1]"
    intersects = f"""
        {cross_product_sql(a, b, c)} * {cross_product_sql(a, b, d)} <= 0
        AND {cross_product_sql(c, d, a)} * {cross_product_sql(c, d, b)} <= 0
        AND least({a}, {b}) <= greatest({c}, {d}) AND least({c}, {d}) <= greatest({a}, {b})"""
    is_valid = f"""CASE
        WHEN size(v) < 4 THEN false
        WHEN size(v) = 4 THEN {cross_product_sql("v[0]", "v[1]", "v[2]")} != 0
        ELSE NOT exists(sequence(0, size(v) - 4), i ->
            exists(sequence(i + 2, size(v) - IF(i = 0, 3, 2)), j -> {intersects}))
    END"""
    return expr(bound("v", ring, is_valid))
