"""End-to-end CLI job tests covering raw file ingestion, side outputs, failures and reruns."""

import json
import os
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landloom.operators.listings import extract_listing_facts
from landloom.operators.maps.gaps import missing_elements
from landloom.operators.maps.layers import union_layers
from landloom.sources import map_xml
from landloom.sources.archive import listing_records, read_archive, read_listing_files
from landloom.sources.layers import read_layers
from landloom.sources.paths import SharedPath
from landloom.sources.releases import require_latest_release, list_releases, publish
from landloom.sources.tables import read_map
from tests import awkward
from tests.brute_force import loading as slow
from tests.brute_force.layers import build_layers_by_zone
from tests.support import (
    assert_same_map_tables,
    assert_same_rows,
    local,
    plain,
    write_table,
)

CRAWL_ARGS = """--templates $D/search_templates.parquet --rules $D/site_rules.parquet
           --fetches $D/page_fetches.parquet"""
CATALOG_ARGS = "--catalog $D/map_catalog.parquet"
SOURCE_ARGS = "--source $D/source_elements.parquet"
ARCHIVED_ARGS = "--archived $D/listing_files.parquet"


def test_failed_publish_keeps_previous_release_as_latest(spark, tmp_path):
    output_dir = str(tmp_path)
    publish(output_dir, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        publish(
            output_dir,
            {
                "a": spark.range(2),
                "b": spark.sql("SELECT int(raise_error('disk full')) id"),
            },
        )
    assert require_latest_release(spark, output_dir).read("a").count() == 1
    publish(
        output_dir,
        {
            "a": require_latest_release(spark, output_dir)
            .read("a")
            .union(spark.range(2))
        },
    )
    assert require_latest_release(spark, output_dir).read("a").count() == 3
    assert len(list_releases(spark, output_dir)) == 2


def test_load_map_from_xml_directory(spark, run, awkward_dir, tmp_path):
    (tmp_path / "xml").mkdir()
    for file_id, fetched_at, xml in awkward.MAP_FILES:
        path = tmp_path / "xml" / f"{file_id}.xml"
        path.write_text(xml or "", encoding="utf-8")
        os.utime(path, (0, 1e9 + fetched_at.minute))
    release = run("load-map --documents $T/xml")
    assert_same_map_tables(
        read_map(spark, f"{tmp_path}/out"), slow.downloaded(awkward_dir)
    )
    quarantine_df = release.read("quarantine")
    malformed_df = quarantine_df.filter("reason = 'malformed'").select("file_id")
    assert_same_rows(malformed_df, zip(range(3, 9)))
    reason_counts_df = quarantine_df.filter("file_id = 1").groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("bad_id", 3), ("bad_coordinate", 3), ("bad_children", 4)]
    )


def test_load_map_uses_declared_encoding_and_requested_zone(run, tmp_path):
    xml = """<?xml version='1.0' encoding='ISO-8859-1'?>
             <osm><node id='1' lat='0' lon='9'><tag k='ö'/></node></osm>"""
    (tmp_path / "town.osm").write_bytes(xml.encode("latin-1"))
    release = run("load-map --documents $T/town.osm --zone 32")
    assert plain(release.read("map_nodes")) == ((1, 500_000, 0),)
    assert plain(release.read("map_tags")) == ((1, "node", "ö", None),)


def test_in_place_merge_is_idempotent(spark, run, awkward_dir, tmp_path):
    run("merge-map --documents $D/map_files.parquet --tables $D")
    run("merge-map --documents $D/map_files.parquet --tables $T/out")
    assert_same_map_tables(read_map(spark, f"{tmp_path}/out"), slow.merged(awkward_dir))


def test_load_catalog_from_csv(run, tmp_path):
    lines = [
        "featureclass,feature",
        "a,b",
        "a,b",
        'a,"say ""x,y"""',
        "a, c ",
        'a,""',
        "a,*",
        "d,",
    ]
    (tmp_path / "catalog.csv").write_text("\n".join(lines))
    release = run("load-catalog --catalog $T/catalog.csv")
    entries = {"b": 2, 'say "x,y"': 1, " c ": 1, "": 1, "*": 1}
    assert_same_rows(
        release.read("map_catalog"), [("a", *entry, 5) for entry in entries.items()]
    )
    assert plain(release.read("without_value")) == (("d", 1),)


def test_extract_reports_missing_elements_and_invalid_nodes(run):
    release = run(
        f"extract-region {SOURCE_ARGS} --box 12,47,14,48 --filters public_transport"
    )
    assert_same_rows(
        release.read("quarantine").select("osm_id", "reason"), [(6, "lat"), (8, "lat")]
    )
    gaps = [
        ("node", 6),
        ("node", 8),
        ("node", 70),
        ("node", 71),
        ("node", 72),
        ("relation", 3),
    ]
    assert_same_rows(release.read("gaps").select("osm_element", "osm_id"), gaps)
    assert_same_rows(
        release.read("map_nodes").select("node_id"), zip([1, 2, 4, 5, 7, 20, 21, 23])
    )


def test_full_backfill_leaves_only_unavailable_elements_missing(spark, run, tmp_path):
    release = run(f"backfill-map {SOURCE_ARGS} --tables $D --until-complete")
    missing_df = missing_elements(read_map(spark, f"{tmp_path}/out")).select(
        "osm_element", "osm_id"
    )
    # Neither of these nodes can be projected, but node 8 keeps its stored position.
    assert_same_rows(release.read("quarantine").select("osm_id"), zip([8, 98]))
    assert_same_rows(missing_df, [*plain(release.read("not_in_source")), ("node", 98)])


def test_refreshed_layers_match_full_rebuild(spark, run, tmp_path):
    initial_release = run(f"build-layers --tables $D {CATALOG_ARGS}")
    [fence] = pq.read_table(
        local(initial_release) / "polygons.parquet" / "tag_key=barrier"
    ).to_pylist()
    assert (fence["geo_len"], fence["geo_area"], fence["srid"]) == (
        Decimal("34.142136"),
        50,
        32633,
    )

    run(f"refresh-layers --documents $D/map_files.parquet --tables $D {CATALOG_ARGS}")
    run("merge-map --documents $D/map_files.parquet --tables $D", "merged")
    run(f"build-layers --tables $T/merged {CATALOG_ARGS}", "rebuilt")
    refreshed, rebuilt = (
        read_layers(spark, f"{tmp_path}/{name}") for name in ("out", "rebuilt")
    )
    for actual_df, expected_df in zip(refreshed, rebuilt):
        assert_same_rows(actual_df, expected_df)

    export = run("export-layers --stored-layers $T/out", "export")
    assert (
        sum(export.read(name).count() for name in rebuilt._fields)
        == union_layers(rebuilt).count()
    )


def test_invalid_coordinates_raise_only_with_fail_on_invalid(run):
    command = f"validate-coordinates {SOURCE_ARGS} --grid-points $D/grid_points.parquet"
    release = run(command)
    assert release.read("valid").count() > 0 and release.read("rejected").count() > 0
    with pytest.raises(ValueError, match="invalid coordinates"):
        run(f"{command} --fail-on-invalid")


def test_archiving_recovers_from_interruption_without_duplicates(
    spark, run, tmp_path, monkeypatch
):
    command = f"archive-listings {CRAWL_ARGS} --listing-files $D/listing_files.parquet"
    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "create_marker", lambda self: None)
        assert run(command) is None
    first_release = run(command)
    second_release = run(command)

    expected_keys = [("007", "00ab"), ("c_site", "10000001"), ("c_site", "22222222")]
    assert_same_rows(
        read_archive(spark, f"{tmp_path}/out").select("site", "page_id"), expected_keys
    )
    assert second_release.read("index").isEmpty()
    [json_path] = (local(first_release) / "listings.json" / "site=007").glob("*.json")
    assert (
        list(json.loads(json_path.read_text()))
        == "base_url html page_id seed_url timestamp url".split()
    )

    stats = (
        first_release.read("seed_statistics")
        .filter(f"seed_url = '{awkward.SEED_URL}'")
        .first()
    )
    assert (
        stats.page_no,
        stats.found,
        stats.saved,
        stats.link_errors,
        len(stats.reload),
    ) == (7, 6, 1, 3, 2)
    rejected_df = first_release.read("rejected_links").filter(
        f"seed_url = '{awkward.SEED_URL}'"
    )
    assert_same_rows(rejected_df.select("reason"), zip(["blank", "no_id", "small"]))


def test_expand_seeds_orders_by_salt_and_reports_invalid_templates(run):
    command = "expand-seeds --templates $D/search_templates.parquet --salt"
    releases = [run(f"{command} {salt}") for salt in ("one", "one", "two")]
    seeds, same_salt_seeds, other_salt_seeds = (
        sorted(plain(release.read("seeds"))) for release in releases
    )
    assert seeds == same_salt_seeds != other_salt_seeds
    unusable_df = releases[0].read("unusable").select("template_id", "reason")
    assert_same_rows(unusable_df, [(7, "unknown_placeholder"), (8, "no_choices")])


def test_resume_builds_next_frontier_and_reports_unknown_hosts(run):
    release = run(f"resume-frontier {CRAWL_ARGS}")
    expected = [("pending", "plain"), ("failed", "plain"), ("needs_render", "rendered")]
    assert_same_rows(
        release.read("next_frontier").select("state", "next_load_via"), expected
    )
    assert_same_rows(
        release.read("errors"), [("", "no_rule", 1), ("unknown.example", "no_rule", 1)]
    )


def test_queue_retries_respects_min_bytes_and_max_attempts(run):
    release = run(
        f"queue-retries {CRAWL_ARGS} {ARCHIVED_ARGS} --min-bytes 99999 --max-attempts 2"
    )
    exhausted_df = release.read("given_up").select("page_id", "reason", "attempts")
    assert_same_rows(exhausted_df, [("10000003", "small", 4), ("22222222", "small", 2)])
    assert release.read("queue").filter("page_id = '00ab'").first().attempts_left == 1


def test_progress_log_has_a_padded_line_per_finished_seed(run):
    release = run(f"report-progress {CRAWL_ARGS} {ARCHIVED_ARGS}")
    part_files = sorted((local(release) / "log.text").glob("*.txt"))
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert len(lines) == release.read("progress").count()
    assert lines[2] == (
        "20.0000% (0002 of 10 seeds)            c.example page  7 | at 00:12:30.0000, "
        "took 00:13:59.9994 | links:  6 found,  1 saved,  2 to reload | errors:  0 page,  3 link"
    )


def test_refresh_proxies_filters_by_country_and_tier(run):
    release = run(
        "refresh-proxies --fetches $D/page_fetches.parquet --codes SK --tiers anonymous"
    )
    assert plain(release.read("proxies").select("proxy")) == (("192.0.2.3:80",),)
    assert release.read("errors").count() == 2


def test_convert_listing_files_reads_directory_and_quarantines_corrupt_files(
    run, tmp_path
):
    (tmp_path / "files").mkdir()
    # Synthetic records; two are intentionally malformed.
    contents = {
        "a b+ö_1.json": '{\n "html": ["x"]\n}',
        "a_2.json": '{"html": [',
        "a_3.json": "",
    }
    for name, content in contents.items():
        (tmp_path / "files" / name).write_text(content)
    release = run("convert-listing-files --listing-files $T/files")
    assert plain(release.read("listings").select("site", "page_id", "html")) == (
        ("a b+ö", "1", ("x",)),
    )
    assert_same_rows(
        release.read("quarantine"), [("a_2.json", "corrupt"), ("a_3.json", "corrupt")]
    )


def test_saved_price_model_reproduces_predictions(run):
    input_args = f"--listing-files $D/listing_files.parquet --tables $D {CATALOG_ARGS}"
    model_release = run(f"train-price-model {input_args}", "model")
    assert_same_rows(
        model_release.read("errors").select("split", "n_listings"),
        [("train", 8), ("test", 3)],
    )
    estimates_df = run(f"estimate-prices {input_args} --model $T/model").read(
        "estimates"
    )
    assert_same_rows(estimates_df, model_release.read("estimates").drop("split"))


def test_new_and_existing_listings_feed_facts_estimates_and_retries(
    spark, run, tmp_path
):
    existing_path = "$D/listing_files.parquet"
    archived_df = run(
        f"archive-listings {CRAWL_ARGS} --listing-files {existing_path}", "archive"
    ).read("index")
    (tmp_path / "archive" / "loose_1.json").write_text("{}")
    facts_df = extract_listing_facts(
        listing_records(read_listing_files(spark, f"{tmp_path}/archive"))
    )
    assert_same_rows(
        facts_df["site", "page_id"],
        [*plain(archived_df["site", "page_id"]), ("loose", "1")],
    )

    run(
        f"train-price-model --listing-files {existing_path} --tables $D {CATALOG_ARGS}",
        "model",
    )
    for _ in range(2):
        run(f"import-listing-files --listing-files {existing_path}", "imported")
    input_args = f"--listing-files $T/archive $T/imported {existing_path} --tables $D {CATALOG_ARGS}"
    assert (
        run(f"estimate-prices {input_args} --model $T/model").read("estimates").count()
        == 12
    )

    retries = run(
        f"queue-retries {CRAWL_ARGS} {ARCHIVED_ARGS} $T/archive --min-bytes 99999",
        "retries",
    )
    failed_ids = {
        row.page_id
        for name in ("queue", "given_up")
        for row in retries.read(name).collect()
    }
    assert failed_ids and not failed_ids & {
        "10000002",
        *(row.page_id for row in archived_df.collect()),
    }


def test_in_place_upserts_preserve_untouched_map_tables(
    spark, run, awkward_dir, tmp_path
):
    run("upsert-nodes --documents $D/map_files.parquet --tables $D")
    for job in ("upsert-way-nodes", "upsert-nodes", "upsert-way-nodes"):
        release = run(f"{job} --documents $D/map_files.parquet --tables $T/out")
        assert not (local(release) / "map_tags.parquet").exists()
    tables = read_map(spark, f"{tmp_path}/out")
    merged = slow.merged(awkward_dir)
    original = read_map(spark, awkward_dir)
    assert_same_map_tables(
        tables, merged._replace(members=original.members, tags=original.tags)
    )
    assert (
        not run(f"build-layers --tables $T/out {CATALOG_ARGS}", "layers")
        .read("polygons")
        .isEmpty()
    )


def test_utm_zone_is_persisted_with_map(run, tmp_path):
    xml = "<osm xmlns='urn:made-up'><node id='1' lat='50.7' lon='6.1'><tag k='a'/></node></osm>"
    (tmp_path / "town.osm").write_text(xml)
    release = run("load-map --documents $T/town.osm --zone 32", "map")
    assert plain(release.read("map_tags")) == ((1, "node", "a", None),)
    run("merge-map --documents $T/town.osm --tables $T/map", "map")
    assert plain(run("export-nodes --tables $T/map").read("nodes").select("srid")) == (
        (32632,),
    )
    with pytest.raises(ValueError, match="in zone 32, not in zone 33"):
        run("merge-map --documents $T/town.osm --tables $T/map --zone 33", "map")


def test_layers_by_zone_are_partitioned_and_exported_by_srid(spark, run, tmp_path):
    cafe_tags = [("amenity", "cafe")]
    path_tags = [("highway", "path")]
    bus_tags = [("route", "bus")]
    # A path crossing both the equator and a zone boundary, and a route anchored at its far end.
    coords = {
        1: (-0.02, 12.02),
        2: (0.01, 11.99),
        3: (-0.01, 12.01),
        4: (89, 0),
        5: (1, -170),
    }
    source_rows = [
        (n, "node", *coord, cafe_tags, None, None) for n, coord in coords.items()
    ]
    members = [
        ("way", 1, ""),
        ("node", 1, "stop"),
        ("node", 2, "stop"),
        ("node", 5, "far"),
    ]
    source_rows += [(1, "way", None, None, path_tags, [4, 3, 2], None)] * 2
    source_rows += [(1, "relation", None, None, bus_tags, None, members)]
    write_table(tmp_path / "source_elements.parquet", "source_elements", source_rows)
    write_table(tmp_path / "map_catalog.parquet", "map_catalog", awkward.CATALOG)
    release = run(
        f"build-layers-by-zone --source $T/source_elements.parquet {CATALOG_ARGS}",
        "zones",
    )

    lines_df = read_layers(spark, f"{tmp_path}/zones").lines[
        "osm_element", "geo_len", "srid"
    ]
    expected = [row for row in build_layers_by_zone(str(tmp_path)) if row[0] == "lines"]
    assert_same_rows(lines_df, [(row[1], row[10], row[13]) for row in expected])
    assert {row.srid for row in lines_df.collect()} == {32632, 32733}
    assert plain(release.read("quarantine").select("osm_id")) == ((4,),)
    assert plain(release.read("far_points")["osm_element", "node_id"]) == (
        ("relation", 5),
    )
    srids = {
        int(path.name[5:]) for path in local(release).glob("points.parquet/srid=*")
    }
    exported_df = (
        run("export-layers --stored-layers $T/zones").read("points").select("srid")
    )
    assert {row.srid for row in exported_df.collect()} == srids == {32602, 32632, 32733}
    with pytest.raises(ValueError, match="not 32607"):
        run("export-layers --stored-layers $T/zones --zone 7")


def test_update_map_rerun_skips_merge_and_backfill(spark, run, tmp_path):
    run("copy-map --tables $D")
    command = (
        f"update-map --documents $D/map_files.parquet {SOURCE_ARGS} {CATALOG_ARGS}"
    )
    assert run(command) == run(command)
    assert len(list_releases(spark, f"{tmp_path}/out")) == 3
    gaps_df = require_latest_release(spark, f"{tmp_path}/out/layers").read("gaps")
    assert_same_rows(gaps_df, missing_elements(read_map(spark, f"{tmp_path}/out")))
    with pytest.raises(ValueError, match="zone 33"):
        run(f"{command} --zone 34")


def test_large_document_is_parsed_with_bounded_memory():
    nodes_xml = "".join(
        f"<node id='{n}' lat='1' lon='2'><tag k='ö'/></node>" for n in range(100_000)
    )
    document = pa.scalar(f"<osm>{nodes_xml}</osm>")
    tracemalloc.start()
    n_rows = sum(
        1
        for _ in map_xml._parse_document_rows(
            ["node"], document, *[pa.scalar(None)] * 3
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_rows == 100_001 and peak_bytes < len(nodes_xml) / 2
