"""Test nearest-segment search per kind against brute force, and check its shuffle volume."""

import math
import random

from landloom.operators.spatial import point_tree, proximity
from tests.support import assert_same_rows, frame, collect_plan_metrics

POINT_TYPE = "struct<x: double, y: double>"
PROBES_SCHEMA = "probe_id long, x double, y double"
SEGMENTS_SCHEMA = f"kind string, owner long, a {POINT_TYPE}, b {POINT_TYPE}"


def distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = min(
        max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx**2 + dy**2 or 1), 0), 1
    )
    return math.dist(p, (a[0] + fraction * dx, a[1] + fraction * dy))


def nearest_segment_results(spark):
    """Return actual and expected matches for short, long, radial and zero-length segments."""
    rng, segments = random.Random(0), [("well", 0, (5, 5), (5, 5))]
    for n, (kind, max_offset) in enumerate(
        [("road", 30)] * 1500 + [("river", 4000)] * 100
    ):
        x, y = rng.uniform(0, 9000), rng.uniform(0, 9000)
        end = x + rng.uniform(-max_offset, max_offset), y + rng.uniform(
            -max_offset, max_offset
        )
        segments.append((kind, n, (x, y), end))
    segments += [
        ("star", (n + 40) % 90, (-2000, -2000), (-3000, -2000 - n)) for n in range(90)
    ]
    probes = [(n, rng.uniform(-900, 9900), rng.uniform(-900, 9900)) for n in range(400)]
    expected = [
        (
            n,
            kind,
            *min(
                (distance(p, a, b), owner)
                for seg_kind, owner, a, b in segments
                if seg_kind == kind
            ),
        )
        for n, *p in probes
        for kind in ("well", "road", "river", "star")
    ]
    input_dfs = frame(spark, PROBES_SCHEMA, probes), frame(
        spark, SEGMENTS_SCHEMA, segments
    )
    return proximity.find_nearest_segments(*input_dfs, fanout=4), expected


def test_deep_tree_search_has_bounded_shuffle_volume(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df, expected = nearest_segment_results(spark)
    assert sum(
        collect_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten")
    ) < 6 * len(expected)
    assert_same_rows(result_df, expected)


def test_coarse_directory_and_replicated_blocks_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(point_tree, "MAX_DIRECTORY_BOXES", 16)
    monkeypatch.setattr(proximity, "_SEARCHES_PER_COPY", 50)
    assert_same_rows(*nearest_segment_results(spark))


def test_empty_segments_or_probes_return_no_rows(spark):
    probes_df = frame(spark, PROBES_SCHEMA, [(1, 0, 0)])
    segments_df = frame(spark, SEGMENTS_SCHEMA, [("road", 1, (0, 0), (1, 1))])
    assert_same_rows(
        proximity.find_nearest_segments(probes_df, segments_df.limit(0)), []
    )
    assert_same_rows(
        proximity.find_nearest_segments(probes_df.limit(0), segments_df), []
    )
