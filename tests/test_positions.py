"""Test row lookup by position and distributed file listing and reading."""

import os

import pytest
from pyspark.sql.functions import array

from landloom import runtime
from landloom.operators.crawl import pages
from landloom.sources.files import read_files
from landloom.sources.positions import rows_at, with_row_positions
from tests.support import (
    assert_same_rows,
    frame,
    collect_plan_metrics,
    plain,
    unreadable,
)

PAGE_BYTES = 2048


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Write 4,000 synthetic pages to eight files in a directory whose name needs URI escaping."""
    log_dir = tmp_path_factory.mktemp("log") / "fetch log+ö"
    pages_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id AS fetch_id",
        "'https://c.example/' || id AS url",
        "'plain' AS load_via",
        "1 AS attempt",
        "0 AS frame_no",
        f"rpad(id, {PAGE_BYTES}, md5(string(id))) AS html",
    )
    pages_df.write.parquet(str(log_dir))
    return log_dir


@pytest.mark.parametrize("max_rows", [1000, 20, 0])
def test_only_selected_pages_are_shuffled_regardless_of_broadcast_limit(
    spark, log, monkeypatch, max_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(runtime, "BLOOM_WORDS", 1)
    fetches_df = with_row_positions(spark.read.parquet(str(log)))
    selected_df = fetches_df.filter("fetch_id % 20 = 3")
    metadata_df = selected_df.selectExpr(
        "* EXCEPT (html, place)", "bigint(NULL) AS frame_id", "array(place) AS places"
    )
    result_df = pages.with_documents(
        runtime.materialize(metadata_df, "chosen"), fetches_df
    )
    assert (
        sum(collect_plan_metrics(result_df, "Exchange", "dataSize"))
        < 1.2 * 200 * PAGE_BYTES
    )
    assert_same_rows(
        result_df["fetch_id", "html"], selected_df.select("fetch_id", array("html"))
    )


def test_each_batch_has_bounded_bitmap_and_scans_only_its_files(
    spark, log, monkeypatch, configure
):
    batch_metrics = []

    def record_batch_metrics(df, purpose):
        if purpose == "wave":
            plan_nodes = ("Scan", "BroadcastExchange")
            batch_metrics.append(
                [
                    max(collect_plan_metrics(df[["*"]], node, "numOutputRows"))
                    for node in plan_nodes
                ]
            )
            assert not collect_plan_metrics(df, "Exchange", "dataSize")
        return runtime.materialize(df, purpose)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr("landloom.sources.positions.materialize", record_batch_metrics)
    fetches_df = with_row_positions(spark.read.parquet(str(log)))
    assert (
        rows_at(
            fetches_df, fetches_df.filter("fetch_id % 2 = 0").select("place")
        ).count()
        == 2000
    )
    n_rows_read, n_bitmap_words = zip(*batch_metrics)
    assert (
        len(batch_metrics) >= 4
        and sum(n_rows_read) == 4000
        and max(n_bitmap_words) <= 20
    )


def test_in_memory_rows_support_lookup_by_position(spark):
    df = with_row_positions(frame(spark, "id long", zip([1, 2, 2, 3])))
    repeated_positions_df = (
        df.filter("id > 1").select("place").union(df.filter("id = 3").select("place"))
    )
    assert_same_rows(rows_at(df, repeated_positions_df).select("id"), zip([2, 2, 3]))
    assert rows_at(df, repeated_positions_df.limit(0)).isEmpty()


@pytest.fixture
def raw_folder(tmp_path):
    contents = {
        "1.xml": "a",
        "deep/er/2 +ö%20.osm": "b",
        "deep/3.xml": "",
        "4.xml/5.xml": "c",
    }
    for name in ("notes.txt", ".6.xml", "_temporary/7.xml", "deep/.hidden/8.xml"):
        contents[name] = ""
    for name, content in contents.items():
        path = tmp_path / "raw files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (0, 1e9 + 0.25))
    return tmp_path / "raw files"


EXPECTED_FILES = [
    ("1.xml", b"a"),
    ("2 +ö%20.osm", b"b"),
    ("3.xml", b""),
    ("5.xml", b"c"),
]


def select_names_and_contents(files_df):
    return files_df.selectExpr("substring_index(path, '/', -1)", "content")


def test_read_files_matches_binary_file_source_and_includes_empty_files(
    spark, raw_folder
):
    files_df = read_files(spark, str(raw_folder), (".xml", ".osm"))
    assert_same_rows(select_names_and_contents(files_df), EXPECTED_FILES)
    binary_files_df = spark.read.load(
        str(raw_folder), "binaryFile", recursiveFileLookup=True
    )
    assert_same_rows(
        files_df.filter("length(content) > 0"), binary_files_df.drop("length")
    )
    assert not [
        name
        for name in files_df.inputFiles()
        if "raw" in name.rpartition("landloom-")[2]
    ]
    assert runtime.repartition_for_parsing(files_df) is files_df


def test_selecting_only_paths_does_not_open_files(spark, raw_folder):
    files_df = read_files(spark, f"{raw_folder}/?.xml", (".xml",))
    (raw_folder / "1.xml").unlink()
    assert len(plain(files_df.select("path"))) == 2
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{raw_folder}/1.xml", (".xml",))


def test_read_files_supports_hadoop_only_filesystems(spark, raw_folder):
    mount_key = "fs.viewfs.mounttable.downloads.link./all"
    spark._jsc.hadoopConfiguration().set(mount_key, raw_folder.parent.as_uri())
    files_df = read_files(spark, "viewfs://downloads/all/raw files", (".xml", ".osm"))
    assert_same_rows(select_names_and_contents(files_df), EXPECTED_FILES)


def test_rows_at_skips_files_without_selected_rows(spark, log):
    fetches_df = with_row_positions(spark.read.parquet(str(log)))
    positions_df = runtime.materialize(
        fetches_df.filter("fetch_id IN (0, 63, 64, 499)")[["place"]], "places"
    )
    with unreadable(sorted(log.glob("*.parquet"))[1:]):
        assert_same_rows(
            rows_at(fetches_df, positions_df).select("fetch_id"), zip([0, 63, 64, 499])
        )
