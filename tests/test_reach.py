"""Tests for transit reachability, computed in-task or with joins for oversized networks."""

import random

from landloom.operators.maps import reach
from tests.brute_force import places
from tests.support import assert_same_rows, frame, collect_plan_metrics


def town(spark):
    """Return actual and expected reach for a 40-route grid plus two routes disconnected from it."""
    rng = random.Random(0)
    nodes = {n: (n % 20 * 600, n // 20 * 600) for n in range(400)}
    nodes |= {400 + n: (1000 * n + 250, 1000 * n) for n in range(9)}
    routes = [set(range(20 * n, 20 * n + 20)) for n in range(20)]
    routes += [set(range(n, 400, 20)) for n in range(20)]
    routes += [set(range(400, 405)), set(range(404, 409))]
    probes = {
        f"p{n}": tuple(rng.choices(range(-900, 12_000, 50), k=2)) for n in range(300)
    }
    route_stops = [
        (n, stop, *nodes[stop]) for n, route in enumerate(routes) for stop in route
    ]
    actual_df = reach.compute_reach_by_rides(
        frame(
            spark,
            "probe_id string, x double, y double",
            [(n, *probes[n]) for n in probes],
        ),
        frame(spark, "rel_id long, node_id long, x double, y double", route_stops),
        radius=500,
    )
    return actual_df, places.reach_by_rides(probes, routes, nodes)


def test_does_not_shuffle_reachable_probe_stop_pairs(spark):
    actual_df, expected = town(spark)
    assert (
        sum(collect_plan_metrics(actual_df, "Exchange", "shuffleRecordsWritten"))
        < 10_000
    )
    assert_same_rows(actual_df, expected)


def test_replicated_hot_network_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(reach, "_SPOTS_PER_COPY", 20)
    assert_same_rows(*town(spark))


def test_combines_stops_from_oversized_and_small_networks(spark, monkeypatch):
    monkeypatch.setattr(reach, "MAX_NETWORK_ROWS", 100)
    assert_same_rows(*town(spark))
