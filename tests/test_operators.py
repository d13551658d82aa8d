"""Test generic operators against brute force, using small blocks to exercise every code path."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from landloom.operators import graphs, prices
from landloom.operators.maps.gaps import build_request_batches
from landloom.operators.overlaps import count_overlaps
from landloom.operators.quantiles import exact_quantiles
from landloom.operators.ranking import number_rows
from landloom.operators.spatial import containment, proximity
from landloom.sources.schemas import MULTI_POLYGON
from tests.brute_force import plane
from tests.brute_force.common import group_by_key
from tests.support import assert_same_rows, frame

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def relax_edges(edges, dist):
    """Return shortest distances by relaxing weighted edges from the initial values in ``dist``."""
    while updates := {
        b: dist[a] + w
        for a, b, w in edges
        if a in dist and dist[a] + w < dist.get(b, math.inf)
    }:
        dist = dist | updates
    return dist


def test_number_rows_across_partitions(spark, many_partitions):
    keys = [None, "", " a", "Z", *(f"k{n:03}" for n in range(300)), "ö", "￿", "🏡"]
    unsorted_df = frame(
        spark, "key string", zip(random.Random(6).sample(keys, len(keys)))
    )
    numbered_df, total = number_rows(unsorted_df, ["key"], "serial")
    assert total == len(keys)
    assert_same_rows(numbered_df.select("serial", "key"), enumerate(keys, 1))


def test_request_batch_numbers_restart_per_element_type(spark, many_partitions):
    gaps = [("way", n) for n in (9, -1, 4, 30)] + [("node", n) for n in (7, 5, 6)]
    assert_same_rows(
        build_request_batches(
            frame(spark, "osm_element string, osm_id bigint", gaps), size=3
        ),
        [
            ("node", 0, [5, 6, 7], 3, 3),
            ("way", 0, [-1, 4, 9], 3, 4),
            ("way", 1, [30], 4, 4),
        ],
    )


def test_connected_components_of_long_chain_hub_and_pairs(spark):
    ids = random.Random(7).sample(range(-1000, 1000), 700)
    groups = [ids[:400], ids[400:680], *zip(ids[680::2], ids[681::2])]
    edges = [
        *pairwise(groups[0]),
        *((groups[1][0], v) for v in groups[1]),
        *groups[2:],
        (5000, 5000),
    ]
    result_df = graphs.connected_components(
        frame(spark, EDGES_SCHEMA, edges * 2), block_edges=90
    )
    assert_same_rows(
        result_df, [(vertex, min(group)) for group in groups for vertex in group]
    )


def test_shortest_distances_across_blocks(spark):
    rng = random.Random(8)
    edges = [
        (a, a + step, rng.choice([0.0, 1.5, 7.0]))
        for a in range(150)
        for step in (1, 4, -3)
    ]
    edges += [(140, v, 0.25) for v in range(200, 330)] + [
        (210, 20, 0.0),
        (900, 901, 1.0),
    ]
    origins_df = frame(spark, "vertex bigint", [(100,), (100,), (901,), (7777,)])
    result_df = graphs.shortest_distances(
        frame(spark, f"{EDGES_SCHEMA}, length double", edges),
        origins_df,
        block_edges=120,
    )
    expected = relax_edges(edges, {100: 0.0, 901: 0.0})
    assert_same_rows(
        result_df, {(v, expected.get(v)) for edge in edges for v in edge[:2]}
    )


def test_transitive_closure_of_chains_cycles_and_hub(spark):
    edges = [*pairwise(range(20)), (19, 15), (30, 30), (2, 9)]
    edges += [edge for leaf in range(51, 62) for edge in [(50, leaf), (leaf, 50)]]
    weighted_edges = [(a, b, 1) for a, b in edges]
    expected = [
        (start, *vertex_distance)
        for start, children in group_by_key(edges).items()
        for vertex_distance in relax_edges(
            weighted_edges, dict.fromkeys(children, 1)
        ).items()
    ]
    assert_same_rows(
        graphs.compute_transitive_closure(frame(spark, EDGES_SCHEMA, edges)), expected
    )


@pytest.mark.parametrize("hub_words", [0, 3, 1000])
def test_count_overlaps(spark, hub_words):
    rng = random.Random(9)
    sets = {
        set_id: {rng.randrange(300) for _ in range(3)}
        | {hub for hub in (-1, -2) if rng.random() < 0.4}
        for set_id in rng.sample(range(-4000, 4000), 400)
    }
    memberships_df = frame(
        spark, "set_id bigint, item bigint", [(s, i) for s in sets for i in sets[s]]
    )
    expected = [
        (s, sum(bool(items & other) for other in sets.values()) - 1)
        for s, items in sets.items()
    ]
    assert_same_rows(count_overlaps(memberships_df, hub_words), expected)


@pytest.fixture
def town(spark):
    """Return probes and places on a 1 m grid: one third each coincident, clustered and sparse."""
    rng = random.Random(10)

    def sample_point(n):
        return tuple(
            float(rng.randint(-extent, extent)) for extent in [(0, 12, 9000)[n % 3]] * 2
        )

    probes = [(n, *sample_point(n)) for n in range(150)]
    places = [(n, "ab"[n % 2], *sample_point(n)) for n in range(600)]
    probes_df = frame(spark, "probe_id bigint, x double, y double", probes)
    return (
        probes,
        places,
        probes_df,
        frame(spark, "place_id bigint, kind string, x double, y double", places),
    )


def test_nearest_place(town):
    probes, places, probes_df, places_df = town
    expected = [
        (n, *min((math.dist(p, q), place_id) for place_id, _, *q in places)[::-1])
        for n, *p in probes
    ]
    assert_same_rows(
        proximity.find_nearest_place(probes_df, places_df, fanout=4), expected
    )
    unmatched_df = proximity.find_nearest_place(probes_df, places_df.limit(0))
    assert_same_rows(unmatched_df, [(n, None, None) for n, *_ in probes])


def test_count_places_within_radius_includes_boundary(town):
    probes, places, probes_df, places_df = town
    pairs = (((n, kind), math.dist(p, q)) for n, *p in probes for _, kind, *q in places)
    distances_by_key = group_by_key(pair for pair in pairs if pair[1] <= 10)
    expected = [
        (*key, len(distances), min(distances))
        for key, distances in distances_by_key.items()
    ]
    assert_same_rows(
        proximity.count_places_within(probes_df, places_df, 10, fanout=3), expected
    )


def test_points_in_polygons_handles_varied_scales_and_long_thin_shapes(spark):
    shell = ((-8, -8), (8, -8), (2, 0), (8, 8), (0, 4), (-8, 8), (-8, -8))
    hole = ((-6, -2), (-4, 2), (-2, -2), (-6, -2))
    shapes = {
        scale: [
            [tuple((x * scale, y * scale) for x, y in ring) for ring in (shell, hole)]
        ]
        for scale in (1, 10, 5000)
    }
    shapes |= {0: [], 2: [[shell, hole], [hole[::-1]]]}
    river = (
        (-45000, -45000),
        (45000, 45000),
        (-45000, 40000),
        (44990, 44995),
        (-45000, -44960),
    )
    [[large_shell, _]] = shapes[5000]
    thin_polygon = [large_shell, tuple((x * 4999, y * 4999) for x, y in shell[::-1])]
    shapes |= {3: [[(*river, river[0])]], 4: [thin_polygon]}
    grid = [
        (x * scale, y * scale)
        for scale in (1, 10, 5000)
        for x in range(-9, 10)
        for y in range(-9, 10)
    ]
    result_df = containment.points_in_polygons(
        frame(
            spark,
            "point_id bigint, x double, y double",
            [(n, *p) for n, p in enumerate(grid)],
        ),
        frame(spark, f"shape bigint, geometry {MULTI_POLYGON}", shapes.items()),
        ["shape"],
        fanout=5,
    )
    expected = [
        (n, s) for n, p in enumerate(grid) for s in shapes if plane.covers(shapes[s], p)
    ]
    assert_same_rows(result_df, expected)


def listings(spark, rows):
    return frame(
        spark, "area double, rooms double, distance_m double, price double", rows
    )


def test_price_model_recovers_coefficients_and_predicts_holdout_set(spark):
    rng = random.Random(11)
    features = [
        (rng.uniform(20, 200), rng.randint(1, 6), rng.uniform(0, 3000))
        for _ in range(600)
    ]
    labeled_rows = [
        (
            a,
            r,
            d,
            4000 * a**0.9 * 1.05**r * (1 + d) ** -0.1 * rng.lognormvariate(0, 0.05),
        )
        for a, r, d in features
    ]
    coefficients = prices.fit(listings(spark, labeled_rows[:400]))
    assert list(coefficients.values())[1:] == pytest.approx(
        [0.9, math.log(1.05), -0.1], abs=0.01
    )
    predictions_df = prices.predict(
        listings(spark, labeled_rows[400:]).selectExpr("*", "'test' split"),
        coefficients,
    )
    assert prices.compute_prediction_errors(predictions_df).first().rmse_ln_price < 0.06


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(50, 2, 100, 9), (70, 3, 500, 8), (90, 2, 50, 7)],
        [(10 * n, 2.1, n * n, n) for n in range(1, 30)],
        [(n + 1, n % 3, n, n) for n in range(1, 30)],
    ],
    ids=["no rows", "too few rows", "a constant term", "collinear terms"],
)
def test_rank_deficient_price_model_predicts_null(spark, rows):
    coefficients = prices.fit(listings(spark, rows))
    assert (
        prices.predict(listings(spark, [(1, 1, 1, 1)]), coefficients).first()[-1]
        is None
    )


@pytest.mark.parametrize("constant", ["area", "rooms", "distance_m"])
def test_constant_feature_yields_null_coefficients_for_any_partition_count(
    spark, constant
):
    rng = random.Random(12)
    listings_df = listings(
        spark, [tuple(rng.uniform(1, 200) for _ in range(4)) for _ in range(1000)]
    )
    for n_partitions in (1, 7, 8, 32):
        train_df = listings_df.withColumn(constant, lit(50.0)).repartition(n_partitions)
        assert set(prices.fit(train_df).values()) == {None}


def test_exact_quantiles_interpolate_within_large_and_tiny_groups(
    spark, many_partitions
):
    rng = random.Random(13)
    groups = {
        None: [4.0],
        "pair": [1.0, 2.0],
        "hot": [rng.randrange(90) / 7 for _ in range(998)],
    }
    rows = [(key, value, n) for key in groups for n, value in enumerate(groups[key])]
    df = frame(spark, "key string, value double, id int", rows)
    probabilities = {"low": 0.1, "top": 1}
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", "id", probabilities),
        [
            (key, len(values), *np.quantile(values, [0.1, 1]).tolist())
            for key, values in groups.items()
        ],
    )
