"""Test that extracts, backfills and lookups match across storage layouts and prune their scans."""

import itertools
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landloom.model import ELEMENT_KEY, Box, MapTables, TagFilter
from landloom.operators import lookup
from landloom.operators.lookup import ElementLookup, coalesce_ranges, in_ranges_sql
from landloom.operators.maps import extracts
from landloom.operators.maps.elements import to_base_tables
from landloom.operators.maps.gaps import missing_elements
from landloom.operators.maps.tiles import get_intersecting_tile_ranges
from landloom.plans.extracts import index_source, split_source
from landloom.queries.by_name import all_queries
from landloom.sources.source_index import filter_by_tiles, read_source, read_tiles
from tests.brute_force import loading as slow
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    collect_plan_metrics,
    write_table,
)

ANY_ID = st.integers(-(2**63), 2**63 - 1)
KEYS_SCHEMA = "osm_element string, osm_id long"
STOP = [("public_transport", "stop")]
STREET = [("highway", "path")]
N_TOWNS, STREETS_PER_TOWN = 60, 50

# Covers the first streets of town 7.
BOUNDING_BOX = Box(6.99, 9.99, 7.01, 10.0035)


def town(town_id):
    """Yield five-node streets with one stop each and a bus route, using a per-town ID range."""
    base_id = town_id * 1_000_000
    for street, offset in itertools.product(range(STREETS_PER_TOWN), range(5)):
        coord = 10 + street / 1000, town_id + offset / 1000
        yield base_id + 5 * street + offset, "node", *coord, (
            STOP if offset == 2 else None
        ), None, None
    for street in range(STREETS_PER_TOWN):
        refs = [base_id + 5 * street + offset for offset in range(5)]
        yield base_id + street, "way", None, None, STREET, refs, None
    members = [("way", base_id + street, "") for street in range(10)]
    yield base_id, "relation", None, None, [("route", "bus")], None, members


@pytest.fixture(scope="module")
def towns(tmp_path_factory):
    """Return a data directory with source elements sorted by type and ID, in row groups of 100."""
    data_dir = tmp_path_factory.mktemp("towns")
    rows = sorted(
        (row for n in range(N_TOWNS) for row in town(n)), key=lambda row: row[1::-1]
    )
    table = make_arrow_table("source_elements", rows)
    pq.write_table(table, data_dir / "source_elements.parquet", row_group_size=100)
    return data_dir


@pytest.fixture(scope="module")
def index(spark, towns):
    index_source(
        read_source(spark, f"{towns}/source_elements.parquet"), f"{towns}/index"
    )
    return read_source(spark, f"{towns}/index")


@pytest.fixture
def scans(monkeypatch):
    """Record the number of files and rows scanned by each lookup."""
    scan_metrics = []
    original_narrowed = ElementLookup.narrowed

    def record_scan(*args):
        df = original_narrowed(*args)
        counts = [
            collect_plan_metrics(df[["*"]], "Scan", name)
            for name in ("numFiles", "numOutputRows")
        ]
        scan_metrics.append(tuple(map(sum, counts)))
        return df

    monkeypatch.setattr(ElementLookup, "narrowed", record_scan)
    return scan_metrics


@given(st.sets(ANY_ID | st.integers(0, 30), min_size=1), st.integers(1, 9))
def test_coalesce_ranges_covers_all_ids_and_excludes_largest_gaps(ids, max_ranges):
    ids = sorted(ids)
    ranges = coalesce_ranges(np.array(ids), np.array(ids), max_ranges)
    assert len(ranges) <= max_ranges and all(
        any(low <= n <= high for low, high in ranges) for n in ids
    )
    gaps = sorted(
        (next_id - prev_id - 1 for prev_id, next_id in itertools.pairwise(ids)),
        reverse=True,
    )
    n_covered = sum(high - low + 1 for low, high in ranges)
    assert n_covered == ids[-1] - ids[0] + 1 - sum(gaps[: max_ranges - 1])


def test_range_predicate_matches_only_ids_within_ranges(spark):
    ranges = [(-(2**63), -8), (-3, -3), (0, 4), (7, 8), (11, 2**63 - 1)]
    expected = [
        n for n in range(-10, 14) if any(low <= n <= high for low, high in ranges)
    ]
    assert_same_rows(
        spark.range(-10, 14).filter(in_ranges_sql("id", ranges)), zip(expected)
    )


def test_lookup_finds_sparse_ids_with_coarse_buckets(spark, index, monkeypatch):
    monkeypatch.setattr(lookup, "_MOST_CELLS", 10)
    keys = [
        (kind, n * 1_000_000 + 3) for kind in ("node", "way") for n in range(N_TOWNS)
    ]
    element_lookup = ElementLookup(
        frame(spark, KEYS_SCHEMA, [*keys, *keys, ("relation", -5)])
    )
    assert_same_rows(element_lookup.found_in(index.elements).select(ELEMENT_KEY), keys)
    assert (
        ElementLookup(frame(spark, KEYS_SCHEMA, [])).found_in(index.elements).isEmpty()
    )


def test_small_bbox_skips_most_row_groups_of_sorted_source(spark, towns, scans):
    source_df = read_source(spark, f"{towns}/source_elements.parquet")
    result_df = extracts.fetch(
        source_df,
        extracts.region(source_df, [TagFilter("public_transport")], BOUNDING_BOX),
    )
    expected = slow.stages_in_box(str(towns), "public_transport", astuple(BOUNDING_BOX))
    assert_same_rows(result_df.select(*ELEMENT_KEY, "stage"), expected)
    assert 0 < sum(n_rows for _, n_rows in scans) < source_df.count() / 20


@pytest.mark.parametrize("key", ["public_transport", "highway", "route"])
def test_indexed_extract_avoids_full_table_scans(towns, index, scans, key):
    result_df = extracts.fetch(
        index, extracts.region(index, [TagFilter(key)], BOUNDING_BOX)
    )
    expected = slow.stages_in_box(str(towns), key, astuple(BOUNDING_BOX))
    assert_same_rows(result_df.select(*ELEMENT_KEY, "stage"), expected)
    assert 0 < max(n_rows for _, n_rows in scans) < index.parents.count() / 4


def test_backfill_prunes_partitions_by_element_type_and_id(spark, index, scans):
    empty_dfs = (frame(spark, f"map_{name}", []) for name in MapTables._fields)
    members = [(1, 7_000_000 + n, "way", n + 1, "") for n in range(10)]
    tables = MapTables(*empty_dfs)._replace(
        members=frame(spark, "map_members", members)
    )
    counts_df = (
        extracts.backfill(index, tables).groupBy("osm_element", "in_source").count()
    )
    assert_same_rows(counts_df, [("way", True, 10), ("node", True, 50)])
    # Of 16 partitions per type, one way partition is read twice and one node partition once.
    assert [min(n_files, 1) for n_files, _ in scans] == [0, 1, 1]
    assert (
        sum(n_files for n_files, _ in scans) <= 6 < len(index.elements.inputFiles()) / 6
    )


@pytest.fixture(scope="module")
def indexed_awkward_dir(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("indexed")
    for name in MapTables._fields:
        (data_dir / f"map_{name}.parquet").symlink_to(
            f"{awkward_dir}/map_{name}.parquet"
        )
    source_df = read_source(spark, f"{awkward_dir}/source_elements.parquet")
    index_source(source_df, f"{data_dir}/source_elements")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "select_by_tag_bbox",
        "extract_region",
        "multi_filter_extract",
        "backfill_until_complete",
    ],
)
def test_query_results_match_for_indexed_and_raw_source(
    spark, awkward_dir, indexed_awkward_dir, name
):
    result_df = all_queries()[name](spark, indexed_awkward_dir)
    assert_same_rows(result_df, getattr(slow, name)(awkward_dir))


def test_backfill_resolves_relations_nested_beyond_lookup_depth(
    spark, awkward_dir, indexed_awkward_dir, monkeypatch
):
    monkeypatch.setattr(extracts, "_LEVELS_BY_LOOKUP", 1)
    expected = list(slow.backfill_until_complete(awkward_dir))
    assert max(round_no for _, _, round_no, _ in expected) > 1
    assert_same_rows(
        all_queries()["backfill_until_complete"](spark, indexed_awkward_dir), expected
    )


def test_find_gaps_matches_missing_elements_of_base_tables(spark, awkward_dir):
    source_df = read_source(
        spark, f"{awkward_dir}/source_elements.parquet"
    ).dropDuplicates(ELEMENT_KEY)
    elements_df = source_df.filter("osm_element != 'node' OR lat BETWEEN 0 AND 80")
    assert_same_rows(
        extracts.find_gaps(elements_df),
        missing_elements(to_base_tables(elements_df, 33)),
    )


def test_tiling_handles_boundary_points_and_long_segments(spark, tmp_path):
    coords = [
        (0, 0),
        (0.25, 0.1),
        (90, 180),
        (-90, -180),
        (95, 3),
        (1, 1),
        (-3.3, 7.7),
        (0, 1e30),
    ]
    source_rows = [
        (n, "node", *coord, None, None, None) for n, coord in enumerate(coords)
    ]
    way_refs = [[0, 5], [1, 99, 6], [4, 2], [0, 0], [4], [], [7, 0], [1, 0]]
    source_rows += [
        (n, "way", None, None, STREET, refs, None) for n, refs in enumerate(way_refs)
    ]
    members = [("way", 4, ""), ("node", 3, None), ("relation", 1, ""), ("way", 99, "")]
    source_rows += [(0, "relation", None, None, None, None, members)]
    source_rows += [
        (1, "relation", None, None, None, None, [("relation", 0, ""), ("way", 0, "")])
    ]
    write_table(
        tmp_path / "source_elements.parquet", "source_elements", source_rows * 2
    )
    tiled_df = all_queries()["split_source_into_tiles"](spark, str(tmp_path))
    assert_same_rows(tiled_df, slow.split_source_into_tiles(str(tmp_path)))


def test_bbox_and_id_fetches_from_tiles_match_full_source(run, awkward_dir):
    run("split-source --source $D/source_elements.parquet", "tiles")
    for bbox in (slow.REGION, (13, 47.5, 13, 47.5)):
        result = run(
            f"fetch-box --tiles $T/tiles --box {','.join(map(str, bbox))} --filters highway"
        )
        stages_df = result.read("source_elements").select(*ELEMENT_KEY, "stage")
        assert_same_rows(stages_df, slow.stages_in_box(awkward_dir, "highway", bbox))
    release = run("fetch-ids --source $T/tiles --kind relation --ids 1 2 2 999")
    result = release.read("source_elements")
    expected = slow.fetched_with_children(
        awkward_dir, {("relation", 1), ("relation", 2)}
    )
    assert_same_rows(result.select(*ELEMENT_KEY, "is_child"), expected)
    with pytest.raises(ValueError, match="no tiles cover"):
        run("fetch-box --tiles $T/tiles --box 0,0,1,91 --filters highway")


def test_bbox_query_scans_only_intersecting_tiles(spark, towns, tmp_path):
    split_source(read_source(spark, f"{towns}/source_elements.parquet"), str(tmp_path))
    tiles_df = read_tiles(spark, str(tmp_path))
    pruned_df = filter_by_tiles(tiles_df, *get_intersecting_tile_ranges(BOUNDING_BOX))
    assert (
        0
        < sum(collect_plan_metrics(pruned_df, "Scan", "numOutputRows"))
        < tiles_df.count() / 3
    )
    result_df = extracts.fetch(
        pruned_df,
        extracts.region(pruned_df, [TagFilter("public_transport")], BOUNDING_BOX),
    )
    expected = slow.stages_in_box(str(towns), "public_transport", astuple(BOUNDING_BOX))
    assert_same_rows(result_df.select(*ELEMENT_KEY, "stage"), expected)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_large_key_set_is_broadcast_as_bitmap(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(400_000).selectExpr(
        "id AS osm_id", "IF(id % 4 > 0, 'node', 'way') AS kind"
    )
    df = df.withColumnRenamed("kind", "osm_element")
    keys_df = spark.range(0, 300_000, 2).selectExpr(
        "'node' AS osm_element", "id AS osm_id"
    )
    result_df = ElementLookup(keys_df).joined(df, how)
    assert (
        sum(collect_plan_metrics(result_df, "BroadcastExchange", "numOutputRows"))
        < 5000
    )
    assert_same_rows(result_df, [("node", osm_id) for osm_id in range(2, 300_000, 4)])
