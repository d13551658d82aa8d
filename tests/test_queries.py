"""Validate each built-in query against SQL, a brute-force reference, or invariant checks."""

import bisect
import struct
from collections import Counter
from itertools import pairwise

import duckdb
import numpy as np
import pytest

from landloom.queries import (
    coordinates,
    crawl,
    extracts,
    gaps,
    layers,
    shapes,
    streams,
    tags,
)
from landloom.queries.by_name import all_queries
from landloom.sources.schemas import INPUT_TABLES
from tests.brute_force import crawl as slow_crawl
from tests.brute_force import layers as slow_layers
from tests.brute_force import loading as slow_loading
from tests.brute_force import places, plane
from tests.brute_force.common import group_by_key, rows
from tests.support import assert_same_rows, plain

SQL_QUERIES = {
    "validate_coordinates": coordinates.COORDINATE_PROBLEMS_SQL,
    "assign_utm_zones": coordinates.UTM_ZONES_SQL,
    "explode_tags": tags.SOURCE_TAGS_SQL,
    "explode_way_nodes": tags.SOURCE_WAY_NODES_SQL,
    "member_positions": tags.SOURCE_MEMBERS_SQL,
    "load_feature_catalog": tags.DISTINCT_CATALOG_SQL,
    "match_features": tags.FEATURES_SQL,
    "feature_attributes": tags.FEATURE_ATTRIBUTES_SQL,
    "catalog_coverage": tags.CATALOG_COVERAGE_SQL,
    "assign_row_ids": tags.TAG_IDS_SQL,
    "element_parents": extracts.ELEMENT_PARENTS_SQL,
    "tag_extents": extracts.TAG_EXTENTS_SQL,
    "missing_elements": gaps.MISSING_ELEMENTS_SQL,
    "reference_counts": gaps.REFERENCE_COUNTS_SQL,
    "batch_missing_ids": gaps.REQUEST_BATCHES_SQL,
    "relation_completeness": gaps.RELATION_COMPLETENESS_SQL,
    "relation_descendants": gaps.RELATION_DESCENDANTS_SQL,
    "build_ways": shapes.WAY_LINES_SQL,
    "route_members": shapes.ROUTED_MEMBERS_SQL,
    "role_counts": shapes.ROLE_COUNTS_SQL,
    "points_layer": layers.POINT_LAYER_SQL,
    "assemble_page_frames": crawl.ASSEMBLED_PAGES_SQL,
    "stream_page_frames": streams.FRAME_PAIRS_SQL,
    "stream_fetch_health": streams.FETCH_HEALTH_SQL,
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (slow_loading, slow_layers, slow_crawl, places)
    for name in all_queries()
    if hasattr(module, name)
}


@pytest.mark.parametrize("query", SQL_QUERIES)
def test_query_matches_reference_sql(query, sample, result_of, folder_of):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{folder_of(sample)}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_QUERIES[query])
        assert result_of(query, sample).column_names == expected.columns
        assert_same_rows(result_of(query, sample), expected.fetchall())


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(query, sample, result_of, folder_of):
    result = result_of(query, sample)
    if "geometry" in result.column_names:
        for row in result.to_pylist():
            _check_geometry(row)
        result = result.drop_columns("geometry")
    assert_same_rows(result, REFERENCE_IMPLEMENTATIONS[query](folder_of(sample)))


def _check_geometry(row):
    geometry = plain(row["geometry"])
    assert len(geometry) == row.get("n_parts", len(geometry))
    if "geo_area" in row:
        assert all(
            ring[0] == ring[-1] and plane.is_valid(ring)
            for part in geometry
            for ring in part
        )
        assert plane.perimeter_and_area(geometry) == pytest.approx(
            (row["geo_len"], row["geo_area"]), abs=2e-6
        )
    else:
        assert sum(map(plane.length, geometry)) == pytest.approx(
            row["geo_len"], abs=2e-6
        )


def decode_wkb(data):
    """Decode big-endian WKB into its geometry type code and nested coordinates."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, data, offset - struct.calcsize(fmt))

    def read_array(read_item):
        return tuple(read_item() for _ in range(*unpack(">I")))

    def read_line():
        return read_array(lambda: unpack(">dd"))

    def read_geometry(*allowed_codes):
        byte_order, code = unpack(">BI")
        assert byte_order == 0 and code in allowed_codes
        if code > 3:
            return code, read_array(lambda: read_geometry(code - 3)[1])
        return code, (
            unpack(">dd")
            if code == 1
            else read_line() if code == 2 else read_array(read_line)
        )

    decoded = read_geometry(1, 5, 6)
    assert offset == len(data)
    return decoded


def check_export_points_wkb(result, folder):
    nodes = rows(folder, "map_nodes")
    assert_same_rows(
        result,
        [(node_id, struct.pack(">BIdd", 0, 1, x, y), 32633) for node_id, x, y in nodes],
    )


def check_export_layers(result, folder):
    def sort_key(row):
        feature, shape = row
        return [
            (v is not None, v)
            for v in (shape.layer, *feature, shape.role, shape.pos, shape.node_id)
        ]

    wkb_types = {
        "points": (1, "Point"),
        "lines": (5, "MultiLineString"),
        "polygons": (6, "MultiPolygon"),
    }
    row_ids = Counter()
    expected = sorted(slow_layers.built(folder).layer_rows(), key=sort_key)
    exported = sorted(plain(result), key=lambda row: row[:2])
    for (*row, wkb, srid), (feature, shape) in zip(exported, expected, strict=True):
        row_ids[shape.layer] += 1
        assert row == [
            shape.layer,
            row_ids[shape.layer],
            *feature,
            shape.role,
            wkb_types[shape.layer][1],
            not shape.vertices,
        ]
        code, geometry = decode_wkb(wkb) if wkb else (1, None)
        assert (code, srid) == (wkb_types[shape.layer][0], 32633)
        if shape.layer == "points":
            assert [geometry] == (shape.vertices or [None])
        elif shape.layer == "lines":
            assert sum(map(plane.length, geometry)) == pytest.approx(shape.geo_len)
        else:
            assert plane.perimeter_and_area(geometry) == pytest.approx(
                (shape.geo_len, shape.geo_area)
            )


def _check_quantiles(result, groups):
    assert sorted(row[:3] for row in plain(result)) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for key1, key2, n, *estimates in plain(result):
        values = sorted(groups[key1, key2])
        assert all(low <= high for low, high in pairwise(estimates))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low_rank, high_rank = (
                bisect.bisect(values, estimate + tol) for tol in (-2e-6, 2e-6)
            )
            assert low_rank < high_rank
            assert low_rank - 0.005 * n <= quantile * n <= high_rank + 0.005 * n + 1


def check_approx_feature_size_quantiles(result, folder):
    non_empty = [
        (f, s) for f, s in slow_layers.built(folder).layer_rows() if s.vertices
    ]
    lengths = [(("lines", f[2]), s.geo_len) for f, s in non_empty if s.layer == "lines"]
    areas = [
        (("polygons", f[2]), s.geo_area) for f, s in non_empty if s.layer == "polygons"
    ]
    _check_quantiles(result, group_by_key(lengths + areas))


def check_approx_fetch_time_quantiles(result, folder):
    fetches = (f for f in set(rows(folder, "page_fetches")) if f.elapsed_s is not None)
    groups = group_by_key(
        ((slow_crawl.host_of(f.url), f.load_via), f.elapsed_s) for f in fetches
    )
    _check_quantiles(result, groups)


def check_approx_tag_statistics(result, folder):
    groups = group_by_key(
        (tag.tag_key, tag)
        for tag in rows(folder, "map_tags")
        if tag.tag_key is not None
    )
    assert sorted(row[:2] for row in plain(result)) == sorted(
        (k, len(v)) for k, v in groups.items()
    )
    for key, _, *estimates in plain(result):
        exact_counts = [
            len({tag[:2] for tag in groups[key]}),
            len({t.tag_value for t in groups[key]} - {None}),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def check_shuffle_frontier(result, folder):
    seeds, hosts, ranks = zip(*sorted(plain(result)))
    assert list(zip(seeds, hosts)) == sorted(
        row[::2] for row in slow_crawl.expand_seed_urls(folder)
    )
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert abs(np.corrcoef(ranks, sorted(ranks))[0, 1]) <= 4 / len(ranks) ** 0.5


def check_stream_new_listings(result, folder):
    archived = {None, *(file.file_name for file in rows(folder, "listing_files"))}
    valid_fetches = {
        (link.rule.site, link.page_id, fetch.fetch_id, link.url, link.seed)
        for link in slow_crawl.links(folder)
        if slow_crawl.file_name(link) not in archived
        for fetch in slow_crawl.tries(folder, link.url, link.rule.load_via)
        if slow_crawl.verdict(link, fetch, [(fetch.html or "").strip()])[1] == "ok"
    }
    assert set(plain(result)) <= valid_fetches
    assert sorted(row[:2] for row in plain(result)) == sorted(
        {row[:2] for row in valid_fetches}
    )


def check_listing_shape_distances(result, folder):
    distances = slow_crawl.shape_distances(folder)
    expected = [(*key, min(candidates)[0]) for key, candidates in distances.items()]
    assert_same_rows(result.select(["file_name", "tag_key", "distance_m"]), expected)
    for name, key, distance_m, *element in plain(result):
        assert element in [
            candidate
            for d, *candidate in distances[name, key]
            if d <= distance_m + 1e-6
        ]


def check_crawl_to_price_estimates(result, folder):
    expected = sorted(slow_crawl.estimates_of_all_listings(folder))
    assert_same_rows(
        result.drop_columns("predicted_price"), [row[:-1] for row in expected]
    )
    # Near a transit stop, a 1 nm rounding error in the projection changes the price's 11th digit.
    prices = result.sort_by("file_name")["predicted_price"].to_numpy()
    np.testing.assert_allclose(
        prices, np.array([row[-1] for row in expected], float), rtol=1e-9
    )


def check_land_cover_grid(result, folder):
    actual = sorted(plain(result))
    expected = sorted(places.land_cover(folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    # The reference uses raw northings, so its areas lose precision in the sixth decimal place.
    measures = ([row[4:] for row in records] for records in (actual, expected))
    np.testing.assert_allclose(*measures, rtol=1e-9, atol=1e-5)


INVARIANT_CHECKS = {
    "land_cover_grid": check_land_cover_grid,
    "crawl_to_price_estimates": check_crawl_to_price_estimates,
    "listing_shape_distances": check_listing_shape_distances,
    "export_points_wkb": check_export_points_wkb,
    "export_layers": check_export_layers,
    "approx_feature_size_quantiles": check_approx_feature_size_quantiles,
    "approx_fetch_time_quantiles": check_approx_fetch_time_quantiles,
    "approx_tag_statistics": check_approx_tag_statistics,
    "shuffle_frontier": check_shuffle_frontier,
    "stream_new_listings": check_stream_new_listings,
}


@pytest.mark.parametrize("query", INVARIANT_CHECKS)
def test_query_satisfies_invariants(query, sample, result_of, folder_of):
    INVARIANT_CHECKS[query](result_of(query, sample), folder_of(sample))


def test_all_queries_are_covered():
    assert {*SQL_QUERIES, *REFERENCE_IMPLEMENTATIONS, *INVARIANT_CHECKS} == set(
        all_queries()
    )
