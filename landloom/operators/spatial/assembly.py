"""Arrow UDFs that assemble each geometry after Spark has joined, filtered and grouped its ways.

Each input row produces one output geometry, so a row is never larger than the requested result.
UDFs are needed because built-in functions cannot express traversing connected lines.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landloom.operators.spatial.segments import (
    Segments,
    indices_within_groups,
    rank_points,
)
from landloom.runtime import arrow_batch_udf
from landloom.sources.schemas import MULTI_LINE, MULTI_POLYGON

# Areas within this relative tolerance are treated as the same ring summed in opposite directions.
_AREA_TOLERANCE = 1e-9

# Processing vertices takes about 30 times their size in memory, so batches are split into chunks.
_VERTICES_PER_CHUNK = 20_000


class _LineBatch(NamedTuple):
    """A batch of lines with their vertices stored in one flat array.

    Half-edge ``2 * i`` traverses line i forwards and ``2 * i + 1`` backwards, so ``edge ^ 1`` is
    the reverse of a half-edge. A path is a list of half-edges.
    """

    points: np.ndarray
    sizes: np.ndarray
    row: np.ndarray

    @classmethod
    def read(cls, lines: pa.ListArray, row: np.ndarray) -> _LineBatch:
        x, y = (axis.to_numpy() for axis in lines.flatten().flatten())
        return cls(x + 1j * y, _sizes(lines), row)

    @classmethod
    def read_rows(cls, rows: pa.ListArray) -> _LineBatch:
        return cls.read(rows.flatten(), np.repeat(np.arange(len(rows)), _sizes(rows)))

    def to_rows(self, n_rows: int) -> pa.ListArray:
        points = pa.StructArray.from_arrays(
            [self.points.real, self.points.imag], ["x", "y"]
        )
        return _to_list_array(
            _to_list_array(points, self.sizes), np.bincount(self.row, minlength=n_rows)
        )

    def step_starts(self) -> np.ndarray:
        stops = np.cumsum(self.sizes)
        return np.column_stack([stops - self.sizes, stops - 1]).ravel()

    def junctions(self) -> np.ndarray:
        """Return the ID of the junction where each half-edge starts."""
        return rank_points(np.repeat(self.row, 2), self.points[self.step_starts()])

    def segments(self) -> Segments:
        line = np.repeat(np.arange(len(self.sizes)), self.sizes)
        idx = np.flatnonzero(np.diff(line) == 0)
        return Segments.between(
            self.points[idx], self.points[idx + 1], line[idx], self.row[line[idx]]
        )

    def laid_flat(self) -> tuple[_LineBatch, np.ndarray]:
        """Return the rows rotated to reduce vertical ray crossings, and each rotation (1 or i)."""
        row = np.repeat(self.row, self.sizes)
        n_rows = self.row.max(initial=-1) + 1
        deltas = np.diff(self.points, prepend=0) * (
            indices_within_groups(self.sizes) > 0
        )
        mean_crossings = []
        for axis in (np.real, np.imag):
            low = np.full(n_rows, np.inf)
            high = np.full(n_rows, -np.inf)
            np.minimum.at(low, row, axis(self.points))
            np.maximum.at(high, row, axis(self.points))
            mean_crossings.append(
                np.bincount(row, abs(axis(deltas)), n_rows)
                / np.maximum(high - low, 1e-9)
            )
        rotations = np.where(mean_crossings[0] > mean_crossings[1], 1j, 1)
        return self._replace(points=self.points * rotations[row]), rotations

    def follow(self, paths: Iterable[list[int]]) -> _LineBatch:
        """Build one line per path, without duplicating the vertex between consecutive half-edges."""
        paths = sorted(paths)
        edges = np.fromiter(itertools.chain.from_iterable(paths), np.int64)
        is_first = indices_within_groups(np.fromiter(map(len, paths), np.int64)) == 0
        vertex_counts = self.sizes[edges // 2] - ~is_first
        offsets = indices_within_groups(vertex_counts) + np.repeat(
            ~is_first, vertex_counts
        )
        edge = np.repeat(edges, vertex_counts)
        points = self.points[
            self.step_starts()[edge] + np.where(edge % 2, -offsets, offsets)
        ]
        sizes = np.add.reduceat(vertex_counts, np.flatnonzero(is_first))
        return _LineBatch(points, sizes, self.row[edges[is_first] // 2])

    def signed_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive if it is anticlockwise."""
        starts = self.step_starts()[::2]
        local = self.points - np.repeat(self.points[starts], self.sizes)
        return np.add.reduceat((local.conj() * np.roll(local, -1)).imag, starts) / 2

    def only(self, mask: np.ndarray) -> _LineBatch:
        return _LineBatch(
            self.points[np.repeat(mask, self.sizes)], self.sizes[mask], self.row[mask]
        )


def _sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], values)


def _get_vertex_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's vertex offset, at any nesting depth, followed by the total vertex count."""
    offsets = np.r_[0, np.cumsum(_sizes(lists))]
    items = lists.flatten()
    return (
        offsets
        if pa.types.is_struct(items.type)
        else _get_vertex_offsets(items)[offsets]
    )


def _chunked(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Apply a function to chunks of rows; only a chunk's last row may exceed the vertex limit."""

    @functools.wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        chunk_ids = sum(map(_get_vertex_offsets, columns))[:-1] // _VERTICES_PER_CHUNK
        offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(chunk_ids)]
        chunks = (
            [column[start:stop] for column in columns]
            for start, stop in itertools.pairwise(offsets)
        )
        return pa.concat_arrays([function(*chunk) for chunk in chunks])

    return wrapper


def _trace_chains(lines: _LineBatch) -> Iterator[list[int]]:
    """Yield maximal paths through junctions of degree 2: open paths first, then cycles."""
    junction = lines.junctions()
    endpoints = np.argsort(junction)
    pairs = endpoints[np.bincount(junction)[junction[endpoints]] == 2].reshape(-1, 2)
    adjacent = dict(np.vstack([pairs, pairs[:, ::-1]]).tolist())
    visited = set()
    for edge in sorted(range(len(junction)), key=adjacent.__contains__):
        path = []
        while edge is not None and edge // 2 not in visited:
            visited.add(edge // 2)
            path.append(edge)
            edge = adjacent.get(edge ^ 1)
        if path:
            yield path


def _sort_anticlockwise(lines: _LineBatch, junction: np.ndarray) -> np.ndarray:
    """Sort half-edges by angle around each junction, breaking ties by where they diverge."""
    starts = lines.step_starts()
    stride = np.resize([1, -1], len(junction))
    angle = np.angle(lines.points[starts + stride] - lines.points[starts])
    _, heading, counts = np.unique(
        junction + 1j * angle, return_inverse=True, return_counts=True
    )

    def tiebreak_key(edge: int) -> list[tuple[float, float]]:
        vertex_idx = starts[edge] + stride[edge] * np.arange(lines.sizes[edge // 2])
        deltas = np.diff(lines.points[vertex_idx])
        turns = zip(
            np.angle(deltas[1:] / deltas[:-1]).round(12), np.cumsum(abs(deltas))
        )
        return [
            (np.sign(turn) / distance, turn) for turn, distance in turns if turn
        ] + [(0, 0)]

    tied = sorted(np.flatnonzero(counts[heading] > 1), key=tiebreak_key)
    tiebreak_rank = np.zeros(len(junction))
    tiebreak_rank[tied] = np.arange(len(tied))
    return np.lexsort((tiebreak_rank, heading))


def _trace_face_loops(
    junction: np.ndarray, order: np.ndarray, start_edges: range
) -> Iterator[list[int]]:
    """Trace the face left of each start edge, splitting it into loops at repeated junctions.

    ``order`` lists the half-edges sorted by ``junction``, then anticlockwise around it.
    """
    # To keep the face on the left, take the next half-edge clockwise from the reversed incoming one.
    is_group_start = np.diff(junction[order], prepend=-1) != 0
    clockwise = np.empty_like(order)
    clockwise[order] = order[
        np.arange(len(order))
        - 1
        + is_group_start * np.bincount(junction)[junction[order]]
    ]
    junction = junction.tolist()
    next_edge = dict(enumerate(clockwise.tolist()))
    for edge in start_edges:
        path, depth = [], {}
        while edge ^ 1 in next_edge:
            depth[junction[edge]] = len(path)
            path.append(edge)
            if (loop_start := depth.get(junction[edge ^ 1])) is not None:
                yield path[loop_start:]
                while len(path) > loop_start:
                    del depth[junction[path.pop()]]
            edge = next_edge.pop(edge ^ 1)


def _check_ring_validity(rings: _LineBatch) -> np.ndarray:
    segments = rings._replace(row=np.arange(len(rings.sizes))).segments()
    invalid = rings.sizes < 4
    invalid[segments.row[np.bincount(segments.tail)[segments.tail] > 1]] = True
    for crossed, _, touched, _ in segments.contacts(finished=invalid):
        invalid[segments.row[np.r_[crossed, touched]]] = True
    return ~invalid


def _sum_by_pair(
    blocks: Iterable[tuple[np.ndarray, ...]], n_rings: int
) -> tuple[np.ndarray, ...]:
    """Sum blocks of ``(ring, ring, term)`` by ring pair, retaining only non-zero sums."""
    pairs, sums = np.empty(0, np.int64), np.empty(0)
    for first, second, terms in blocks:
        pairs, inverse = np.unique(
            np.r_[pairs, first * n_rings + second], return_inverse=True
        )
        sums = np.bincount(inverse, np.r_[sums, terms])
        pairs, sums = pairs[sums != 0], sums[sums != 0]
    return *np.divmod(pairs, n_rings), sums


def _find_holes_within_shells(
    rings: _LineBatch, area: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each hole with the larger shells that wind around the inner side of all its sections."""
    segments = rings.laid_flat()[0].segments().split()
    probes = np.flatnonzero(segments.stretch_starts() & (area[segments.line] < 0))
    probe_holes = segments.line[probes]
    terms = (
        (probe_holes[idx], ring, right)
        for idx, ring, _, right in segments.windings(probes)
    )
    hole, shell, n_inside = _sum_by_pair(terms, len(area))
    is_larger = area[shell] > -area[hole] * (1 + _AREA_TOLERANCE)
    is_within = is_larger & (n_inside == np.bincount(probe_holes)[hole])
    return hole[is_within], shell[is_within]


def _assemble_polygons(
    rings: _LineBatch,
    shells: np.ndarray,
    hole: np.ndarray,
    shell: np.ndarray,
    n_rows: int,
) -> pa.ListArray:
    """Build a polygon for each of ``shells``, assigning each hole to its first paired shell."""
    holes, first_idx = np.unique(hole, return_index=True)
    parent_shell = np.r_[shells, shell[first_idx]]
    ring_order = np.r_[shells, holes][np.argsort(parent_shell, kind="stable")]
    polygons = _to_list_array(
        rings.to_rows(n_rows).flatten().take(ring_order),
        np.bincount(parent_shell)[shells],
    )
    return _to_list_array(polygons, np.bincount(rings.row[shells], minlength=n_rows))


def _extract_boundary(segments: Segments, n_kept: int) -> Segments:
    """Return the boundary of the first ``n_kept`` rings minus the rest, interior on the left."""
    starts = segments.stretch_starts()
    # Winding numbers of the kept (0) and removed (1) rings on either side of each ring section.
    windings = np.zeros((2, 2, starts.sum()), np.int64)
    for section, ring, *terms in segments.windings(np.flatnonzero(starts)):
        for side, term in zip(windings, terms):
            np.add.at(side, ((ring >= n_kept).astype(int), section), term)
    on_left, on_right = ((windings[:, 0] > 0) & (windings[:, 1] <= 0))[
        :, np.cumsum(starts) - 1
    ]
    tail, head = np.where(
        on_left, [segments.tail, segments.head], [segments.head, segments.tail]
    )
    distinct = segments.distinct()
    return segments._replace(tail=tail, head=head).take(
        distinct[(on_left != on_right)[distinct]]
    )


def _order_into_rings(boundary: Segments) -> Segments:
    """Order boundary segments along their rings and set ``line`` to the ring index."""
    junction = np.ravel([boundary.tail, boundary.head], "F")
    target = np.ravel([boundary.head, boundary.tail], "F")
    branch_edges = np.flatnonzero(np.bincount(junction)[junction] > 2)
    slope_rank = np.zeros(len(junction))
    slope_rank[sorted(branch_edges, key=lambda edge: boundary.slope(edge // 2))] = (
        np.arange(len(branch_edges))
    )
    order = np.lexsort((slope_rank, target < junction, junction))
    paths = sorted(_trace_face_loops(junction, order, range(0, len(junction), 2)))
    edges = np.fromiter(itertools.chain.from_iterable(paths), np.int64)
    ring = np.repeat(np.arange(len(paths)), np.fromiter(map(len, paths), np.int64))
    return boundary.take(edges // 2)._replace(line=ring)


@arrow_batch_udf("boolean")
@_chunked
def is_valid_ring(rings: pa.Array) -> pa.Array:
    """Check that a ring with no consecutive duplicate vertices does not cross or touch itself."""
    return pa.array(_check_ring_validity(_LineBatch.read(rings, np.arange(len(rings)))))


@arrow_batch_udf(MULTI_LINE)
@_chunked
def merge_lines(rows: pa.Array) -> pa.Array:
    """Merge lines wherever exactly two endpoints meet, reversing them as needed."""
    lines = _LineBatch.read_rows(rows)
    return lines.follow(_trace_chains(lines)).to_rows(len(rows))


@arrow_batch_udf(MULTI_LINE)
@_chunked
def enclosed_rings(rows: pa.Array) -> pa.Array:
    """Return the valid rings formed by connecting distinct lines at their endpoints.

    Enclosed faces produce anticlockwise rings; outer boundaries of face groups are clockwise.
    """
    lines = _LineBatch.read_rows(rows)
    junction = lines.junctions()
    rings = lines.follow(
        _trace_face_loops(
            junction, _sort_anticlockwise(lines, junction), range(len(junction))
        )
    )
    return rings.only(_check_ring_validity(rings)).to_rows(len(rows))


@arrow_batch_udf(MULTI_POLYGON)
@_chunked
def difference(kept_rings: pa.Array, removed_rings: pa.Array) -> pa.Array:
    """Return polygons for the area covered by ``kept_rings`` but not by ``removed_rings``.

    All input and output rings have the covered area on their left. Ring tracing and nesting are
    exact; intersection points are rounded to doubles only on output.
    """
    kept = _LineBatch.read_rows(kept_rings)
    removed = _LineBatch.read_rows(removed_rings)
    combined, rotations = _LineBatch(
        *map(np.concatenate, zip(kept, removed))
    ).laid_flat()
    boundary = _order_into_rings(
        _extract_boundary(combined.segments().split(), len(kept.sizes))
    )
    starts = np.flatnonzero(np.diff(boundary.line, prepend=-1))
    # The area left of a ring belongs to the innermost enclosing shell, which may be the ring itself.
    ring, enclosing, winding = _sum_by_pair(
        (terms[:3] for terms in boundary.windings(starts)), len(starts)
    )
    ring = ring[winding > 0]
    enclosing = enclosing[winding > 0]
    shells = ring[ring == enclosing]
    pairs = np.argsort(-np.bincount(ring)[enclosing], kind="stable")
    pairs = pairs[~np.isin(ring[pairs], shells)]

    sizes = np.bincount(boundary.line) + 1
    row = boundary.row[starts]
    points = boundary.points[np.insert(boundary.head, starts, boundary.tail[starts])]
    rings = _LineBatch(points * np.repeat(rotations[row].conj(), sizes) + 0, sizes, row)
    return _assemble_polygons(
        rings, shells, ring[pairs], enclosing[pairs], len(kept_rings)
    )


@arrow_batch_udf(MULTI_POLYGON)
@_chunked
def nest_rings(rows: pa.Array) -> pa.Array:
    """Build polygons from rings, treating each anticlockwise ring as a shell.

    A clockwise ring becomes a hole of the smallest larger shell that fully contains it, if any.
    """
    rings = _LineBatch.read_rows(rows)
    area = rings.signed_areas()
    hole, shell = _find_holes_within_shells(rings, area)
    pairs = np.argsort(area[shell], kind="stable")
    return _assemble_polygons(
        rings, np.flatnonzero(area > 0), hole[pairs], shell[pairs], len(rows)
    )
