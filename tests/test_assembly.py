"""Test line merging, ring stitching and subtraction against an exact brute-force reference.

Shapes are generated on a small grid so that touching, overlapping and collinear cases are common.
"""

import cmath
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.operators.maps import shapes
from landloom.operators.spatial import assembly, boxes
from landloom.sources.schemas import LINE
from tests.brute_force import plane
from tests.support import assert_same_rows, frame, plain

LINES_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))
)
ROUTED_LINES_SCHEMA = (
    f"rel_id bigint, osm_role string, target string, is_ring boolean, line {LINE}"
)

hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)
points = st.tuples(
    *(st.integers(start, start + 4).map(float) for start in (300_000, 5_250_000))
)
closed_lines = st.lists(points, min_size=3, max_size=6).map(
    lambda p: plane.squeezed([*p, p[0]])
)
valid_rings = st.lists(closed_lines, max_size=7).map(
    lambda rings: [*filter(plane.is_valid, rings)]
)


def box(left, bottom, right, top):
    return ((left, bottom), (right, bottom), (right, top), (left, top), (left, bottom))


def anticlockwise(ring):
    return (
        ring
        if sum(plane.orientation(ring[0], a, b) for a, b in pairwise(ring)) > 0
        else ring[::-1]
    )


def call_arrow_udf(udf, *columns):
    return plain(
        udf.__wrapped__(
            *(pa.array(rows, LINES_ARROW_TYPE) for rows in columns)
        ).to_pylist()
    )


def sides(lines):
    return Counter(frozenset(segment) for line in lines for segment in pairwise(line))


@hypothesis_settings
@given(st.lists(closed_lines, max_size=8))
def test_ring_validity(rings):
    actual = assembly.is_valid_ring.__wrapped__(
        pa.array([*rings, None], LINES_ARROW_TYPE.value_type)
    )
    assert actual.to_pylist() == [*map(plane.is_valid, rings), False]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.lists(points, min_size=2, max_size=3), max_size=14), max_size=3
    )
)
def test_merge_lines_preserves_segments_and_joins_only_degree_two_endpoints(rows):
    rows = [[tuple(line) for line in lines if line[0] != line[-1]] for lines in rows]
    for lines, merged in zip(
        rows, call_arrow_udf(assembly.merge_lines, rows), strict=True
    ):
        assert sides(merged) == sides(lines)
        assert sorted(map(len, merged)) == sorted(map(len, plane.merged(lines)))


def test_grid_faces_match_brute_force():
    rng = random.Random(0)
    grid_edges = [
        ((x, y), (x + dx, y + dy))
        for x in range(3)
        for y in range(3)
        for dx, dy in [(0, 1), (1, 0), (1, 1)]
    ]
    rows = [
        [
            box(-1, -1, 9, 9),
            *(edge[:: rng.choice([1, -1])] for edge in rng.sample(grid_edges, 16)),
        ]
        for _ in range(40)
    ]
    for lines, polygons in zip(
        rows,
        call_arrow_udf(
            assembly.nest_rings, call_arrow_udf(assembly.enclosed_rings, rows)
        ),
    ):
        expected = plane.polygons_of_lines(lines)
        assert len(polygons) == len(expected)
        assert plane.perimeter_and_area(polygons) == pytest.approx(
            plane.perimeter_and_area(expected)
        )


@hypothesis_settings
@given(st.lists(valid_rings, max_size=3))
def test_nest_rings(rows):
    expected_rows = [plane.polygons_of_rings(rings) for rings in rows]
    both_orientations = [
        [p[0][::step] for p in polygons for step in (1, -1)]
        for polygons in expected_rows
    ]
    for polygons, expected in zip(
        call_arrow_udf(assembly.nest_rings, both_orientations),
        expected_rows,
        strict=True,
    ):
        assert len(polygons) == len(expected)
        assert plane.perimeter_and_area(polygons) == pytest.approx(
            plane.perimeter_and_area(expected)
        )


@hypothesis_settings
@given(st.lists(st.tuples(valid_rings, valid_rings), min_size=1, max_size=2))
def test_difference(rows):
    subject_rings, clip_rings = (
        [list(map(anticlockwise, row[i])) for row in rows] for i in (0, 1)
    )
    actual = call_arrow_udf(assembly.difference, subject_rings, clip_rings)
    for polygons, row in zip(actual, rows, strict=True):
        boundary = plane.difference_boundary(
            *([[ring] for ring in rings] for rings in row)
        )
        assert plane.perimeter_and_area(polygons) == pytest.approx(
            plane.boundary_measures(boundary), abs=1e-6
        )


def make_triangles_on_slanted_edge(rng):
    """Generate four triangles whose slanted bases are collinear to within double precision."""
    origin = complex(400_000 + 999 * rng.random(), 5_200_000 + 999 * rng.random())
    edge = cmath.rect(rng.uniform(50, 150), rng.uniform(0, 7))
    triangles = [(0, 1, complex(rng.random(), 1))]
    for _ in range(3):
        apex = complex(
            rng.uniform(0.3, 0.7), rng.choice([0.2, 0.2, -0.2]) * rng.random()
        )
        triangles.append((rng.uniform(-0.1, 0.45), rng.uniform(0.55, 1.1), apex))
    rings = [
        [origin + edge * vertex for vertex in (*triangle, triangle[0])]
        for triangle in triangles
    ]
    return [anticlockwise(tuple((p.real, p.imag) for p in ring)) for ring in rings]


def test_difference_and_nesting_match_exact_arithmetic_for_nearly_collinear_edges():
    rows = [make_triangles_on_slanted_edge(random.Random(seed)) for seed in range(120)]
    differences = call_arrow_udf(
        assembly.difference, [row[:1] for row in rows], [row[1:] for row in rows]
    )
    nested = call_arrow_udf(
        assembly.nest_rings, [[*row, *(ring[::-1] for ring in row)] for row in rows]
    )
    for rings, difference, polygons in zip(rows, differences, nested, strict=True):
        boundary = plane.difference_boundary(
            [rings[:1]], [[ring] for ring in rings[1:]]
        )
        expected = plane.boundary_measures(boundary)
        assert plane.perimeter_and_area(difference) == pytest.approx(expected, abs=1e-6)
        expected = plane.perimeter_and_area(plane.polygons_of_rings(rings))
        assert plane.perimeter_and_area(polygons) == pytest.approx(expected, abs=1e-6)


def test_subtracting_inner_rings_on_slanted_edge_preserves_remaining_area(spark):
    vertices = [
        (400612.4550691463, 5200001.77557297),
        (400509.28740735364, 5200049.4634522125),
        (400540.83454441186, 5199924.714844295),
        (400621.954851082, 5199997.384425144),
        (400522.158865147, 5200043.513792074),
        (400571.6456766182, 5199991.37145636),
        (400634.07583988446, 5199991.7816593135),
        (400534.71031789825, 5200037.7120500095),
        (400573.4846796558, 5199995.349944111),
    ]
    roles = {0: "outer", 3: "inner", 6: "inner"}
    rows = [
        (1, roles[n], "ring", False, [*vertices[n : n + 3], vertices[n]]) for n in roles
    ]
    result_df = shapes.subtract_inner(
        shapes.build_role_polygons(frame(spark, ROUTED_LINES_SCHEMA, rows))
    )
    assert_same_rows(result_df.select("geo_area", "geom_issue"), [(4253.568285, None)])


@pytest.mark.parametrize(
    "heading", [1, 1j, cmath.rect(1, 0.8)], ids=["east", "north", "slanted"]
)
def test_comparison_count_is_linear_for_long_narrow_ring_with_many_holes(
    heading, monkeypatch
):
    pair_counts = []
    original_meet = boxes._meet
    n_vertices = 100_000
    monkeypatch.setattr(
        boxes,
        "_meet",
        lambda a, b: pair_counts.append(a.shape[1]) or original_meet(a, b),
    )

    def make_single_row(rings):
        points = np.concatenate(rings) * heading + complex(400_000, 5_200_000)
        sizes = np.array([len(ring) for ring in rings])
        return assembly._LineBatch(points, sizes, 0 * sizes).to_rows(1)

    zigzag = np.arange(n_vertices) + 2j * (np.arange(n_vertices) % 2)
    shell = make_single_row([np.r_[zigzag, zigzag[::-1] + 9j, zigzag[0]]])
    holes = make_single_row(
        [np.array([0, 1, 1j, 0]) + 4j + x for x in range(10, n_vertices - 10, 20)]
    )
    assert assembly.is_valid_ring.__wrapped__(shell.flatten()).to_pylist() == [True]
    faces = assembly.nest_rings.__wrapped__(assembly.enclosed_rings.__wrapped__(shell))
    [[polygon]] = assembly.difference.__wrapped__(faces.flatten(), holes)
    assert len(polygon) == 1 + len(holes[0])
    assert sum(pair_counts) < 200 * 2 * n_vertices


def test_difference_is_independent_of_block_size(monkeypatch):
    subject_rings = [[box(0, 0, 100, 9)]]
    clip_rings = [[box(x, y, x + 3, y + 3) for x in range(-1, 100, 5) for y in (1, 7)]]
    expected = call_arrow_udf(assembly.difference, subject_rings, clip_rings)
    monkeypatch.setattr(boxes, "_PAIRS_PER_BLOCK", 7)
    assert call_arrow_udf(assembly.difference, subject_rings, clip_rings) == expected


def test_ring_check_is_consistent_for_short_and_long_rings(spark):
    rng = random.Random(1)
    rings = [
        [(rng.randrange(4) * 8, rng.randrange(4) * 8) for _ in range(rng.randint(1, 7))]
        for _ in range(400)
    ]
    rings = [(*ring, ring[0]) for ring in rings]
    densified_rings = [
        (
            *(
                (a[0] + (b[0] - a[0]) * i / 8, a[1] + (b[1] - a[1]) * i / 8)
                for a, b in pairwise(r)
                for i in range(8)
            ),
            r[0],
        )
        for r in rings
    ]
    ways_df = frame(
        spark, f"way_id bigint, line {LINE}", enumerate(rings + densified_rings)
    ).selectExpr("*", "true is_closed")
    result_df = shapes.with_ring_check(ways_df).select("way_id", "is_ring")
    assert_same_rows(result_df, enumerate(map(plane.is_valid, rings * 2)))


SQUARE = box(0, 0, 10, 10)
RELATIONS = {
    "two shells, a hole each": (
        [SQUARE, box(20, 0, 30, 10)],
        [box(2, 2, 4, 4), box(22, 2, 24, 4)],
        96,
        192,
    ),
    "island in a hole": ([SQUARE, box(4, 4, 6, 6)], [box(2, 2, 8, 8)], 64, 64),
    "inner across the shell": ([SQUARE], [box(8, 4, 12, 6)], 44, 96),
    "inner outside": ([SQUARE], [box(20, 0, 22, 2)], 40, 100),
    "inner cuts in two": ([SQUARE], [box(4, 0, 6, 10)], 56, 80),
    "inner covers all": ([SQUARE], [SQUARE[::-1]], 0, 0),
    "adjoining shells merge": (
        [SQUARE, box(10, 2, 20, 8)],
        [((1, 1), (2, 2))],
        60,
        160,
    ),
    "shells touch at a corner": (
        [SQUARE, box(0, 0, -2, -2)],
        [box(2, 2, 4, 4)],
        56,
        100,
    ),
    "outer never closes": ([SQUARE[:-1]], [box(2, 2, 4, 4)], 0, 0),
    "ways start along each other": (
        [
            ((0, 0), (5, 0), (5, -4), (9, -4), (9, 4)),
            ((0, 0), (5, 0), (5, 4), (9, 4)),
            ((0, 0), (0, 8), (9, 8), (9, 4)),
        ],
        [box(1, 1, 2, 2)],
        38,
        55,
    ),
}


def test_subtract_inner_handles_split_rotated_and_reversed_rings(spark):
    rng, rows, expected = random.Random(2), [], []
    for rel_id, (outer, inner, perimeter, area) in enumerate(
        list(RELATIONS.values()) * 4
    ):
        expected.append((rel_id, perimeter, area, None if area else "empty"))
        for role, line in [("outer", line) for line in outer] + [
            ("inner", line) for line in inner
        ]:
            for _ in range(rel_id // len(RELATIONS)):
                line = tuple((-y, x) for x, y in line)
            split_index = rng.randrange(2, len(line) + 1)
            for part in filter(
                lambda part: len(part) > 1,
                [line[: split_index + 1], line[split_index:]],
            ):
                rows += [
                    (rel_id, role, "ring", False, part[:: rng.choice([1, -1])])
                    for _ in "ab"
                ]
    rng.shuffle(rows)
    result_df = shapes.subtract_inner(
        shapes.build_role_polygons(frame(spark, ROUTED_LINES_SCHEMA, rows))
    )
    assert_same_rows(
        result_df.select("rel_id", "geo_len", "geo_area", "geom_issue"), expected
    )


def test_single_ring_fast_path_matches_stitching(spark):
    rng = random.Random(3)
    vertex_lists = [
        [(rng.random(), rng.random()) for _ in range(rng.randint(3, 6))]
        for _ in range(200)
    ]
    rings = [*filter(plane.is_valid, ((*ring, ring[0]) for ring in vertex_lists))]

    def build_polygons(is_ring):
        rows = [
            (rel_id, "outer", "ring", is_ring and len(line) > 2, line)
            for rel_id, ring in enumerate(rings)
            for line in (ring, ring[::-1], ring[:1] * 2)
        ]
        return shapes.build_role_polygons(frame(spark, ROUTED_LINES_SCHEMA, rows))

    assert build_polygons(True).filter("n_parts = 1").count() == len(rings) > 50
    assert_same_rows(build_polygons(True), build_polygons(False))
