"""Exact geometric predicates and noding for the segments within each row of an Arrow batch.

Operations are vectorized over the batch, with positions stored as complex numbers. Vertices are
ranked by row, x and y, which isolates rows and avoids special-casing vertical segments. Crossings
are stored as fractions, and predicates fall back to exact rational arithmetic when floating-point
rounding makes the result ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from landloom.operators.spatial.boxes import BoxTree

_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps

ExactPoint = tuple[Fraction, Fraction]


def _rank(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    )
    return ranks


def rank_points(row: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Dense-rank points by row, x and y; equal points in the same row share a rank."""
    return _rank(row, points.real, points.imag)


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each of ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _to_exact_point(point: complex) -> ExactPoint:
    return Fraction(point.real), Fraction(point.imag)


def _rank_rounding_errors(values: Sequence[Fraction]) -> list[int]:
    """Map each value's float rounding error to an integer rank, preserving order and sign."""
    errors = [value - Fraction(float(value)) for value in values]
    ranks = {error: rank for rank, error in enumerate(sorted({0, *errors}))}
    return [ranks[error] - ranks[0] for error in errors]


class Segments(NamedTuple):
    """Directed segments from vertex ``tail`` to vertex ``head``, in order along their ``line``.

    Each segment's supporting line passes through the double-precision points ``west`` and
    ``east``. ``points`` holds the vertex positions, rounded for the vertices in ``crossings``.
    """

    tail: np.ndarray
    head: np.ndarray
    line: np.ndarray
    row: np.ndarray
    west: np.ndarray
    east: np.ndarray
    points: np.ndarray
    crossings: dict[int, ExactPoint]

    @classmethod
    def between(
        cls, a: np.ndarray, b: np.ndarray, line: np.ndarray, row: np.ndarray
    ) -> Segments:
        tail, head = np.split(rank_points(np.tile(row, 2), np.concatenate([a, b])), 2)
        points = np.zeros(2 * len(a), complex)
        points[tail], points[head] = a, b
        return cls(
            tail, head, line, row, *np.where(tail < head, [a, b], [b, a]), points, {}
        )

    def take(self, selection: np.ndarray) -> Segments:
        return Segments(
            *(column[selection] for column in self[:6]), self.points, self.crossings
        )

    def span(
        self, segment: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and higher vertex id of each segment."""
        tail = self.tail[segment]
        head = self.head[segment]
        return np.minimum(tail, head), np.maximum(tail, head)

    def slope(self, segment: int) -> Fraction | float:
        (ax, ay), (bx, by) = _to_exact_point(self.west[segment]), _to_exact_point(
            self.east[segment]
        )
        return (by - ay) / (bx - ax) if ax != bx else math.inf

    def _turn(self, segment: int, point: ExactPoint) -> Fraction:
        (ax, ay), (bx, by) = _to_exact_point(self.west[segment]), _to_exact_point(
            self.east[segment]
        )
        return (bx - ax) * (point[1] - ay) - (by - ay) * (point[0] - ax)

    def side(self, segment: np.ndarray, vertex: np.ndarray) -> np.ndarray:
        """Return 1 for a vertex above its segment's supporting line, 0 on it and -1 below it."""
        points = self.points[vertex]
        direction = self.east[segment] - self.west[segment]
        offset = points - self.west[segment]
        det_left = direction.real * offset.imag
        det_right = direction.imag * offset.real
        crossing_error_scale = (
            np.isin(vertex, list(self.crossings)) * abs(direction) * abs(points)
        )
        is_not_endpoint = (vertex != self.tail[segment]) & (
            vertex != self.head[segment]
        )
        sides = np.sign(det_left - det_right) * is_not_endpoint
        is_ambiguous = is_not_endpoint & (
            abs(det_left - det_right)
            < _ROUNDING_TOLERANCE
            * (abs(det_left) + abs(det_right) + crossing_error_scale)
        )
        for i in np.flatnonzero(is_ambiguous):
            exact_det = self._turn(
                segment[i], self.crossings.get(vertex[i]) or _to_exact_point(points[i])
            )
            sides[i] = (exact_det > 0) - (exact_det < 0)
        return sides

    def _tree(self) -> BoxTree:
        (low, high), endpoints = self.span(), self.points[[self.tail, self.head]]
        boxes = np.array(
            [low, endpoints.imag.min(axis=0), -high, -endpoints.imag.max(axis=0)]
        )
        return BoxTree(boxes, self.row, endpoints.mean(axis=0))

    def contacts(
        self, finished: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of intersections as ``(first, second, segment, endpoint)`` arrays.

        ``first`` and ``second`` are pairs of crossing segments. Each ``endpoint`` belongs to another
        segment and lies in the interior of the corresponding ``segment``. Rows that the caller
        marks in ``finished`` during iteration are not searched further.
        """
        low, high = self.span()
        for first, second in self._tree().pairs(finished):
            overlaps = (low[first] < high[second]) & (low[second] < high[first])
            first, second = first[overlaps], second[overlaps]
            segment = np.r_[first, first, second, second]
            endpoint = np.r_[low[second], high[second], low[first], high[first]]
            sides = self.side(segment, endpoint)
            crosses = (sides.reshape(2, 2, -1).prod(axis=1) < 0).all(axis=0)
            touches = (
                (sides == 0) & (low[segment] < endpoint) & (endpoint < high[segment])
            )
            yield first[crosses], second[crosses], segment[touches], endpoint[touches]

    def _crossing(self, first: int, second: int) -> ExactPoint:
        a = _to_exact_point(self.west[first])
        b = _to_exact_point(self.east[first])
        t = self._turn(second, a) / (self._turn(second, a) - self._turn(second, b))
        return a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])

    def split(self) -> Segments:
        """Node the lines in a single pass, so that segments meet only at endpoints or coincide."""
        segment_ids = np.arange(len(self.tail))
        parent_batches, endpoints, crossed_batches, crossings = (
            [segment_ids, segment_ids],
            [self.tail, self.head],
            [],
            [],
        )
        for first, second, touched_segments, touching_endpoints in self.contacts():
            parent_batches.append(touched_segments)
            endpoints.append(touching_endpoints)
            crossed_batches += [first, second]
            crossings += list(map(self._crossing, first, second)) * 2
        parent_ids, endpoints = np.concatenate(
            parent_batches + crossed_batches
        ), np.concatenate(endpoints)
        if len(parent_ids) == 2 * len(segment_ids):
            return self

        split_points = np.r_[
            self.points[endpoints], [complex(*crossing) for crossing in crossings]
        ]
        x_error, y_error = (
            np.r_[
                0 * endpoints,
                _rank_rounding_errors([crossing[axis] for crossing in crossings]),
            ]
            for axis in (0, 1)
        )
        vertex = _rank(
            self.row[parent_ids], split_points.real, x_error, split_points.imag, y_error
        )
        points = np.zeros(len(split_points), complex)
        points[vertex] = split_points
        exact_crossings = dict(zip(vertex[len(endpoints) :].tolist(), crossings))
        order = np.lexsort(
            (vertex * np.sign(self.head - self.tail)[parent_ids], parent_ids)
        )
        parent_ids = parent_ids[order]
        vertex = vertex[order]
        tail_idx = np.flatnonzero((np.diff(parent_ids) == 0) & (np.diff(vertex) != 0))
        subsegments = self.take(parent_ids[tail_idx])
        return subsegments._replace(
            tail=vertex[tail_idx],
            head=vertex[tail_idx + 1],
            points=points,
            crossings=exact_crossings,
        )

    def distinct(self) -> np.ndarray:
        """Deduplicate coincident segments, returning the index of one segment per group."""
        low, high = self.span()
        return np.unique(low * len(self.points) + high, return_index=True)[1]

    def stretch_starts(self) -> np.ndarray:
        """Return a mask of the noded ring segments that start a ring or leave a junction.

        The faces on either side of a ring stay the same from one such segment to the next.
        """
        degree = np.bincount(np.concatenate(self.span(self.distinct())))
        return (degree[self.tail] > 2) | (np.diff(self.line, prepend=-1) != 0)

    def windings(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of winding number terms as ``(probe_idx, line, left, right)`` arrays.

        Requires noded ring segments (see :meth:`split`). A ring's terms sum to its winding numbers
        immediately left and right of the probe segment. They are found by casting a ray downwards.
        """
        (low, high), direction = self.span(), np.sign(self.head - self.tail)
        origin = low[probes]
        min_y = np.full(len(probes), self.points.imag.min(initial=0))
        rays = np.array([origin, min_y, -origin, -self.points[origin].imag])
        for probe_idx, candidate in self._tree().meeting(rays):
            spans_ray = origin[probe_idx] < high[candidate]
            probe_idx = probe_idx[spans_ray]
            candidate = candidate[spans_ray]
            probe = probes[probe_idx]
            side = 2 * self.side(candidate, low[probe]) + self.side(
                candidate, high[probe]
            )
            above = direction[candidate] * (side >= 0)
            below = direction[candidate] * (side > 0)
            left, right = np.where(direction[probe] > 0, [above, below], [below, above])
            yield probe_idx, self.line[candidate], left, right
