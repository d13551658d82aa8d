"""Brute-force planar geometry using exact fractions. Points are ``(x, y)``; lines are tuples."""

import functools
import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise


@functools.cache
def exact(line):
    return tuple((Fraction(x), Fraction(y)) for x, y in line)


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def on_segment(p, a, b):
    return min(a, b) <= p <= max(a, b) and orientation(a, b, p) == 0


def intersection_points(a, b, c, d):
    if max(a, b) < min(c, d) or max(c, d) < min(a, b):
        return set()
    if (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    ):
        fraction = orientation(c, d, a) / (orientation(c, d, a) - orientation(c, d, b))
        return {(a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))}
    return {p for p in (a, b, c, d) if on_segment(p, a, b) and on_segment(p, c, d)}


def squeezed(line):
    return tuple(point for point, _ in groupby(line))


def length(line):
    return math.fsum(math.dist(a, b) for a, b in pairwise(line))


def area(ring):
    return float(
        abs(sum(orientation((0, 0), a, b) for a, b in pairwise(exact(ring)))) / 2
    )


def perimeter_and_area(polygons):
    """Return the total perimeter and area of polygons given as lists of rings, shell first."""
    perimeter = sum(length(ring) for rings in polygons for ring in rings)
    return perimeter, sum(
        area(rings[0]) - sum(map(area, rings[1:])) for rings in polygons
    )


@functools.cache
def is_valid(ring):
    edges = list(pairwise(exact(squeezed(ring))))
    for i, j in combinations(range(len(edges)), 2):
        are_adjacent = j - i in (1, len(edges) - 1)
        if len(intersection_points(*edges[i], *edges[j])) != are_adjacent:
            return False
    return len(edges) >= 3


def locate_point_in_ring(p, ring):
    """Return 1 if the point is inside the ring, 0 if on its boundary and -1 if outside."""
    inside = False
    for a, b in pairwise(exact(ring)):
        if on_segment(p, a, b):
            return 0
        if (a[1] > p[1]) != (b[1] > p[1]):
            inside ^= p[0] < a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
    return 1 if inside else -1


def covers(polygons, p):
    return any(
        locate_point_in_ring(p, shell) >= 0
        and all(locate_point_in_ring(p, hole) <= 0 for hole in holes)
        for shell, *holes in polygons
    )


def pieces(rings, splitters):
    splitter_edges = [edge for ring in splitters for edge in pairwise(exact(ring))]
    return {
        segment
        for ring in rings
        for a, b in pairwise(exact(ring))
        for segment in pairwise(
            sorted(
                {a, b}.union(
                    *(intersection_points(a, b, *edge) for edge in splitter_edges)
                )
            )
        )
    }


def _offset_midpoint(a, b, offset=0):
    return (a[0] + b[0]) / 2 - offset * (b[1] - a[1]), (a[1] + b[1]) / 2 + offset * (
        b[0] - a[0]
    )


def lies_within(inner, outer):
    if min(inner) < min(outer) or max(inner) > max(outer) or area(inner) >= area(outer):
        return False
    return all(
        locate_point_in_ring(_offset_midpoint(*segment), outer) >= 0
        for segment in pieces([inner], [outer])
    )


def assign_holes(shells, outlines):
    polygons = {shell: [shell] for shell in shells}
    for outline in outlines:
        if enclosing_shells := [
            shell for shell in shells if lies_within(outline, shell)
        ]:
            polygons[min(enclosing_shells, key=area)].append(outline)
    return list(polygons.values())


def polygons_of_rings(lines):
    rings = [squeezed(line) for line in lines if is_valid(line)]
    distinct_rings = list(
        {frozenset(map(frozenset, pairwise(ring))): ring for ring in rings}.values()
    )
    return assign_holes(distinct_rings, distinct_rings)


def polygons_of_lines(lines):
    """Polygonize lines. Among cycles sharing a line, the innermost are faces and the outermost are outlines."""
    lines = {min(line, line[::-1]) for line in map(squeezed, lines) if len(line) > 1}
    cycles = {}

    def find_cycles(path, used, allowed):
        if path[0] == path[-1]:
            cycles[used] = path
            return
        for line in allowed - used:
            for directed_line in (line, line[::-1]):
                if directed_line[0] == path[-1] and directed_line[-1] not in path[1:]:
                    find_cycles(path + directed_line[1:], used | {line}, allowed)

    for line in lines:
        find_cycles(line, frozenset([line]), {other for other in lines if other > line})
    cycles = {used: ring for used, ring in cycles.items() if is_valid(ring)}
    nested = [
        (a, b)
        for a in cycles
        for b in cycles
        if a & b and lies_within(cycles[a], cycles[b])
    ]
    faces = [
        ring
        for used, ring in cycles.items()
        if all(used != outer for _, outer in nested)
    ]
    outlines = [
        ring
        for used, ring in cycles.items()
        if all(used != inner for inner, _ in nested)
    ]
    return assign_holes(faces, outlines)


def difference_boundary(subject_polygons, clip_polygons):
    """Return the boundary segments of the difference, oriented with its interior on the left."""
    rings = [
        ring for polygon in (*subject_polygons, *clip_polygons) for ring in polygon
    ]

    def is_in_difference(p):
        return covers(subject_polygons, p) and not covers(clip_polygons, p)

    boundary = []
    for a, b in pieces(rings, rings):
        left_inside, right_inside = (
            is_in_difference(_offset_midpoint(a, b, Fraction(sign, 10**40)))
            for sign in (1, -1)
        )
        if left_inside != right_inside:
            boundary.append((a, b) if left_inside else (b, a))
    return boundary


def boundary_measures(boundary):
    signed_area = sum(orientation((0, 0), a, b) for a, b in boundary) / 2
    return sum(map(length, boundary)), float(signed_area)


def merged(lines):
    lines = list(lines)
    endpoint_counts = Counter(
        endpoint for line in lines for endpoint in (line[0], line[-1])
    )
    for junction in (
        endpoint for endpoint, count in endpoint_counts.items() if count == 2
    ):
        incident_lines = [line for line in lines if junction in (line[0], line[-1])]
        if len(incident_lines) == 2:
            first, second = (
                line if line[0] == junction else line[::-1] for line in incident_lines
            )
            lines = [line for line in lines if line not in incident_lines] + [
                first[::-1] + second[1:]
            ]
    return lines
