"""Streaming tests covering multiple micro-batches, out-of-order data, restarts and batch replay."""

import os
import time

import pytest

from landloom.plans.crawl import import_listing_files
from landloom.plans.history import read_history
from landloom.queries.inputs import read_crawl_tables, listing_files
from landloom.sources import releases
from landloom.sources.archive import read_archive, read_index
from landloom.sources.map_xml import stream_documents
from landloom.sources.releases import list_releases
from landloom.sources.shards import SHARD_ROWS_SETTING
from landloom.sources.tables import read_map, stream_parquet
from landloom.streaming import crawl, maps
from tests import awkward
from tests.brute_force import loading as slow
from tests.support import (
    assert_same_map_tables,
    assert_same_rows,
    timestamp_at,
    frame,
    plain,
    unreadable,
    write_table,
)


def backdate_file(path, days):
    os.utime(path, (0, time.time() - days * 86_400))


@pytest.fixture(autouse=True)
def gather_indexes_early(monkeypatch):
    monkeypatch.setattr(releases, "_GATHER_EVERY", 2)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that restarts a stream for each batch and returns its output path.

    Each batch is written as a file with an older modification time than the previous one.
    """

    def run_batches(table, batches, start_stream):
        for batch_id, rows in enumerate(batches):
            write_table(tmp_path / "in" / f"{batch_id}.parquet", table, rows)
            backdate_file(tmp_path / "in" / f"{batch_id}.parquet", days=30 * batch_id)
            stream_df = stream_parquet(
                spark, f"{tmp_path}/in", table, files_per_batch=1
            )
            start_stream(stream_df, f"{tmp_path}/out").awaitTermination()
            if batch_id == 0:
                # Simulate a crash after the first batch is written but before it is committed.
                commits = tmp_path / "out" / "_checkpoint" / "commits"
                for commit_file in commits.glob(
                    f"*{max(p.name for p in commits.glob('[0-9]'))}*"
                ):
                    commit_file.unlink()
        return f"{tmp_path}/out"

    return run_batches


DOWNLOAD_BATCHES = [
    awkward.MAP_FILES[10:],
    awkward.MAP_FILES[1:9],
    awkward.MAP_FILES[::9],
]


def test_streaming_ingest_matches_batch_load(spark, feed, awkward_dir):
    output = feed("map_files", DOWNLOAD_BATCHES, maps.ingest_map)
    assert_same_map_tables(read_map(spark, output), slow.downloaded(awkward_dir))
    releases = list_releases(spark, output)
    assert [release.label for release in releases] == ["batch0", "batch1", "batch2"]
    assert plain(releases[2].read("applied").select("osm_id", "file_id")) == ((99, 10),)
    assert releases[1].read("quarantine").filter("reason = 'malformed'").count() == 6


def test_gap_tracking_matches_reference_with_many_shards(
    spark, feed, awkward_dir, configure
):
    configure({SHARD_ROWS_SETTING: 1})
    base_map = read_map(spark, awkward_dir)
    output = feed(
        "map_files",
        DOWNLOAD_BATCHES,
        lambda df, out: maps.track_gaps(df, base_map, out),
    )
    assert list_releases(spark, output)[-1].label == "batch2"
    assert_same_rows(
        maps.read_gaps(spark, output), slow.stream_missing_elements(awkward_dir)
    )
    assert_same_map_tables(read_map(spark, output), slow.downloaded(awkward_dir))


def test_history_includes_late_downloads_across_restarts(spark, feed, awkward_dir):
    base_map = read_map(spark, awkward_dir)
    output = feed(
        "map_files",
        DOWNLOAD_BATCHES,
        lambda df, out: maps.follow_changes(df, out, base_map),
    )
    assert_same_rows(read_history(spark, output), slow.map_change_history(awkward_dir))
    assert_same_map_tables(read_map(spark, output), slow.merged(awkward_dir))


def test_ingest_accepts_old_xml_files_and_quarantines_empty_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    output = f"{tmp_path}/out"
    way_xml = "<osm><way id='{}'><nd ref='2'/></way></osm>"
    for days, files in {
        0: {7: way_xml.format(1)},
        30: {8: way_xml.format(3), 9: ""},
    }.items():
        for file_id, xml in files.items():
            (tmp_path / "in" / f"{file_id}.xml").write_text(xml)
            backdate_file(tmp_path / "in" / f"{file_id}.xml", days)
        maps.ingest_map(
            stream_documents(spark, f"{tmp_path}/in"), output
        ).awaitTermination()
    assert_same_rows(read_map(spark, output).way_nodes, [(1, 1, 2), (3, 1, 2)])
    quarantined = [
        release.read("quarantine") for release in list_releases(spark, output)
    ]
    assert [plain(df["file_id", "reason"]) for df in quarantined] == [
        (),
        ((9, "malformed"),),
    ]
    with pytest.raises(ValueError, match="zone 33"):
        maps.ingest_map(stream_documents(spark, f"{tmp_path}/in"), output, zone=32)


def make_log_batches():
    log = awkward.fetch_log()
    return [log[::2], log[::-1]]


def test_each_listing_is_archived_once(spark, feed, awkward_dir, result_of):
    inputs = read_crawl_tables(spark, awkward_dir)
    archived_df = listing_files(spark, awkward_dir)
    output = feed(
        "page_fetches",
        make_log_batches(),
        lambda df, out: crawl.archive_new_listings(df, *inputs, out, archived_df),
    )
    assert_same_rows(read_index(spark, output), result_of("stream_new_listings"))
    records = read_archive(spark, output).select("site", "page_id", "url", "seed_url")
    assert_same_rows(records, read_index(spark, output).drop("fetch_id"))


def test_batches_and_restarts_do_not_read_existing_archive_files(
    spark, awkward_dir, result_of, tmp_path
):
    output = f"{tmp_path}/out"
    inputs = read_crawl_tables(spark, awkward_dir)

    def run_batch(name, rows):
        write_table(tmp_path / "in" / f"{name}.parquet", "page_fetches", rows)
        stream_df = stream_parquet(spark, f"{tmp_path}/in", "page_fetches")
        crawl.archive_new_listings(stream_df, *inputs, output).awaitTermination()

    import_listing_files(listing_files(spark, awkward_dir), output)
    run_batch("nothing", [])
    existing_files = list((tmp_path / "out").glob("0*/*.parquet/*.parquet"))
    (site, page_id, *_), *expected = sorted(plain(result_of("stream_new_listings")))
    import_listing_files(
        frame(spark, "listing_files", [(f"{site}_{page_id}.json", "{}")]), output
    )
    with unreadable(existing_files):
        run_batch("all", awkward.fetch_log())
    with unreadable((tmp_path / "out").glob("0*/*.parquet/*.parquet")):
        run_batch("again", awkward.fetch_log())
    assert_same_rows(read_index(spark, output).filter("fetch_id IS NOT NULL"), expected)


def test_each_fetch_is_counted_once(spark, feed, result_of):
    output = feed("page_fetches", make_log_batches(), crawl.watch_fetch_health)
    assert_same_rows(
        crawl.read_fetch_health(spark, output), result_of("stream_fetch_health")
    )


def test_frame_join_retains_unmatched_documents_across_restarts(spark, feed):
    def make_fetch(fetch_id, frame_no, minutes):
        url = "https://www.d.example:8443/x"
        return (
            fetch_id,
            url,
            "rendered",
            1,
            frame_no,
            f" page {fetch_id}",
            None,
            timestamp_at(minutes),
            1,
        )

    batch1 = [
        make_fetch(1, 0, 7),
        make_fetch(2, 1, 7),
        make_fetch(3, 1, 1000),
        make_fetch(4, 1, 6.99),
    ]
    batch2 = [
        *batch1,
        make_fetch(5, 1, 17),
        make_fetch(6, 1, 17.01),
        make_fetch(7, 0, 995),
        make_fetch(8, 0, 17),
    ]
    rules = frame(spark, "site_rules", awkward.RULES)
    batches = [batch1, batch2, [make_fetch(9, 1, 996)] * 50]
    output = feed(
        "page_fetches", batches, lambda df, out: crawl.pair_frames(df, rules, out)
    )
    pairs = crawl.read_frame_pairs(spark, output).drop("url", "attempt")
    expected = [(1, 2), (1, 5), (7, 3), (7, 9), (8, 5), (8, 6)]
    assert_same_rows(pairs, [(a, b, (f"page {a}", f"page {b}")) for a, b in expected])
    assert "html" not in list_releases(spark, output)[0].read("waiting").columns


def test_index_compaction_limits_directories_read(spark, tmp_path):
    index = releases.Index("seen", "id bigint")
    folder = str(tmp_path)
    for n in range(7):
        releases.publish(
            folder, {"seen": spark.range(n, n + 1, 1, 1)}, derived=index.gathered
        )
    assert_same_rows(index.read(spark, folder), zip(range(7)))
    assert (
        len(
            {path.rpartition("/")[0] for path in index.read(spark, folder).inputFiles()}
        )
        == 3
    )
