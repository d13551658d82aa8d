"""Test that in-place map updates read and write only the affected shards."""

import os

import pytest

from landloom.model import MapTables
from landloom.operators.maps.gaps import missing_elements, reference_counts
from landloom.plans import loading
from landloom.plans.extracts import backfill_map, index_source
from landloom.plans.history import read_history, record_changes
from landloom.plans.layers import update_map
from landloom.sources.gap_index import OPEN_GAPS, REFERENCE_COUNTS
from landloom.sources.map_xml import stream_documents
from landloom.sources.paths import SharedPath
from landloom.sources.releases import require_latest_release, list_releases
from landloom.sources.shards import SHARD_ROWS_SETTING, shard_sql
from landloom.sources.source_index import read_source
from landloom.sources.stored_map import open_map
from landloom.sources.tables import read_map, read_table
from landloom.streaming.maps import ingest_map, read_gaps, read_ingested, track_gaps
from tests.brute_force import loading as slow
from tests.support import (
    assert_same_map_tables,
    assert_same_rows,
    timestamp_at,
    frame,
    local,
    plain,
    unreadable,
    write_table,
)

# Space the synthetic IDs so that consecutive elements fall into different ID ranges.
STEP, N_ELEMENTS = 5000, 64


def node(osm_id, lat=0, tag=""):
    return f"<node id='{osm_id}' lat='{lat}' lon='15'>{tag}</node>"


def way(osm_id, *refs):
    return (
        f"<way id='{osm_id}'>"
        + "".join(f"<nd ref='{ref}'/>" for ref in refs)
        + "</way>"
    )


def make_map_file_row(file_id, *elements):
    return file_id, timestamp_at(file_id), f"<osm>{''.join(elements)}</osm>"


def downloads(spark, *files):
    return frame(spark, "map_files", files)


def list_shard_dirs(release):
    """Return the table name of each shard directory in a release, in sorted order."""
    return sorted(path.parent.stem for path in local(release).glob("*/shard=*"))


@pytest.fixture
def stored(spark, tmp_path):
    """Write an unsharded map with tagged nodes and three-node ways, and return its path."""
    ids = [n * STEP for n in range(N_ELEMENTS)]
    tables = MapTables(
        [(n, 1.0, 2.0) for n in ids],
        [(n, pos, n + pos) for n in ids for pos in (1, 2, 3)],
        [(1, 0, "way", 1, "")],
        [(n, "node", "name", str(n)) for n in ids],
    )
    for name, rows in tables._asdict().items():
        write_table(tmp_path / "plain" / f"map_{name}.parquet", f"map_{name}", rows)
    return f"{tmp_path}/plain"


@pytest.fixture
def sharded(spark, stored, tmp_path, configure):
    """Copy the `stored` map to a new directory with a few shards per table, and return its path."""
    configure({SHARD_ROWS_SETTING: 10})
    loading.copy_map(read_map(spark, stored), f"{tmp_path}/map")
    return tmp_path / "map"


def list_unrelated_shard_files(spark, folder, osm_id):
    """Yield the files of every shard that `osm_id` does not map to, across all releases."""
    [shard_key] = spark.sql(f"SELECT {shard_sql(f'{osm_id}L')}").first()
    for table_dir in folder.glob("0*/*.parquet"):
        shards_by_id = {
            int(shard.name[6:]): shard for shard in table_dir.glob("shard=*")
        }
        n_shards = 1 << max(shards_by_id, default=0).bit_length()
        unrelated_shards = (
            shard for i, shard in shards_by_id.items() if i != shard_key % n_shards
        )
        yield from (
            file for shard in unrelated_shards for file in shard.glob("*.parquet")
        )


def test_single_node_upsert_reads_and_writes_one_shard(spark, sharded):
    updates_df = downloads(spark, make_map_file_row(1, node(7 * STEP)))
    with unreadable(list_unrelated_shard_files(spark, sharded, 7 * STEP)):
        release = loading.upsert_nodes(
            updates_df, read_map(spark, str(sharded)), str(sharded)
        )
    assert list_shard_dirs(release) == ["map_nodes"]
    assert plain(release.read("changes")) == (
        (7 * STEP, 500_000, 0, "updated", 1, 1, 2),
    )
    expected = [
        (n * STEP, *((5e5, 0.0) if n == 7 else (1.0, 2.0))) for n in range(N_ELEMENTS)
    ]
    assert_same_rows(read_map(spark, str(sharded)).nodes, expected)
    assert open_map(spark, str(sharded)).releases_in_use() == {"00000001", "00000002"}


def test_shortened_way_rewrites_one_shard_and_removes_stale_nodes(
    spark, sharded, stored
):
    shortened_df = downloads(spark, make_map_file_row(1, way(STEP, 8, 9)))
    with unreadable(list_unrelated_shard_files(spark, sharded, STEP)):
        release = loading.upsert_way_nodes(shortened_df, None, str(sharded))
    assert list_shard_dirs(release) == ["map_way_nodes"]
    unchanged = plain(read_map(spark, stored).way_nodes.filter(f"way_id != {STEP}"))
    assert_same_rows(
        read_map(spark, str(sharded)).way_nodes,
        [*unchanged, (STEP, 1, 8), (STEP, 2, 9)],
    )


def test_merge_can_clear_shards_and_empty_merge_writes_no_shards(spark, sharded):
    untagged_df = downloads(
        spark, make_map_file_row(1, *(node(n * STEP) for n in range(1, N_ELEMENTS)))
    )
    assert (
        list_shard_dirs(loading.merge_map(untagged_df, None, str(sharded))).count(
            "map_tags"
        )
        == 1
    )
    assert not list_shard_dirs(
        loading.merge_map(downloads(spark, make_map_file_row(2)), None, str(sharded))
    )
    tables = read_map(spark, str(sharded))
    assert plain(tables.tags) == ((0, "node", "name", "0"),)
    assert [table.count() for table in tables[:3]] == [N_ELEMENTS, 3 * N_ELEMENTS, 1]
    loading.merge_map(
        downloads(spark, make_map_file_row(3, node(0))), None, str(sharded)
    )
    assert read_map(spark, str(sharded)).tags.isEmpty()


def test_table_with_oversized_shards_is_resharded_once(spark, stored, configure):
    def upsert_and_count_shards(*ids):
        updates_df = downloads(spark, make_map_file_row(1, *map(node, ids)))
        return len(list_shard_dirs(loading.upsert_nodes(updates_df, None, stored)))

    configure({SHARD_ROWS_SETTING: 20})
    assert [upsert_and_count_shards(-1), upsert_and_count_shards(*range(-200, -1))] == [
        4,
        1,
    ]
    assert upsert_and_count_shards(-300) > 8 and upsert_and_count_shards(-301) == 1
    assert [table.count() for table in read_map(spark, stored)[:2]] == [
        N_ELEMENTS + 202,
        192,
    ]


def test_update_without_base_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="base tables"):
        loading.merge_map(downloads(spark), None, str(tmp_path))


def test_small_batch_accesses_one_shard_of_map_and_versions(spark, tmp_path, configure):
    def run_batch(file):
        write_table(tmp_path / "in.parquet" / f"{file[0]}.parquet", "map_files", [file])
        stream_df = stream_documents(spark, f"{tmp_path}/in.parquet")
        ingest_map(stream_df, f"{tmp_path}/map").awaitTermination()
        return require_latest_release(spark, f"{tmp_path}/map")

    configure({SHARD_ROWS_SETTING: 10})
    run_batch(
        make_map_file_row(
            5, *(node(n * STEP, 0, "<tag k='a'/>") for n in range(N_ELEMENTS))
        )
    )
    with unreadable(list_unrelated_shard_files(spark, tmp_path / "map", STEP)):
        newer, late = (
            run_batch(make_map_file_row(n, node(STEP, n, "<tag k='b'/>")))
            for n in (6, 4)
        )
    assert (list_shard_dirs(newer), list_shard_dirs(late)) == (
        ["map_nodes", "map_tags", "versions"],
        [],
    )
    tables, versions = read_ingested(spark, f"{tmp_path}/map")
    assert_same_rows(versions.groupBy("file_id").count(), [(5, N_ELEMENTS - 1), (6, 1)])
    assert_same_rows(
        tables.tags.groupBy("tag_key").count(), [("a", N_ELEMENTS - 1), ("b", 1)]
    )


def test_batch_opens_and_closes_gaps_using_only_affected_shards(
    spark, stored, tmp_path, configure
):
    def run_batch(file):
        write_table(tmp_path / "in.parquet" / f"{file[0]}.parquet", "map_files", [file])
        stream_df = stream_documents(spark, f"{tmp_path}/in.parquet")
        track_gaps(stream_df, tables, str(output)).awaitTermination()

    configure({SHARD_ROWS_SETTING: 40})
    tables = read_map(spark, stored)
    output = tmp_path / "gaps"
    run_batch(make_map_file_row(1, way(STEP, STEP + 1, STEP + 2, STEP + 7, STEP + 1)))
    unrelated_files = *list_unrelated_shard_files(
        spark, output, STEP
    ), *list_unrelated_shard_files(spark, output / "initial", STEP)
    with unreadable([*unrelated_files, *(tmp_path / "plain").glob("*.parquet")]):
        run_batch(
            make_map_file_row(
                2, way(STEP, STEP + 1, STEP + 2, STEP + 8), node(STEP + 1)
            )
        )
    assert list_shard_dirs(require_latest_release(spark, str(output))) == [
        "open_gaps",
        "reference_counts",
    ]
    gaps = read_gaps(spark, str(output))
    affected_gaps = gaps.filter(f"osm_id DIV {STEP} = 1")
    assert_same_rows(
        affected_gaps, [("node", STEP + 2, 1, 0, False), ("node", STEP + 8, 1, 0, True)]
    )
    assert gaps.count() == 3 * N_ELEMENTS - 1


def test_updates_maintain_gap_index_and_backfill_prunes_shards(
    spark, sharded, configure
):
    # The node count quadruples here, which would trigger a full reshard with smaller shards.
    configure({SHARD_ROWS_SETTING: 40})
    output = str(sharded)
    index_release = loading.index_gaps(read_map(spark, output), output)
    assert set(list_shard_dirs(index_release)) == {"open_gaps", "reference_counts"}
    unrelated_nodes = (
        node(n * STEP + pos) for n in range(N_ELEMENTS) if n != 1 for pos in (1, 2, 3)
    )
    relation_xml = (
        f"<relation id='1'><member type='relation' ref='{STEP}' role=''/></relation>"
    )
    loading.merge_map(
        downloads(spark, make_map_file_row(1, relation_xml, *unrelated_nodes)),
        None,
        output,
    )

    source_df = frame(
        spark, "source_elements", [(STEP + 1, "node", 1, 15, None, None, None)]
    )
    with unreadable(list_unrelated_shard_files(spark, sharded, STEP)):
        shortened_df = downloads(
            spark, make_map_file_row(2, way(STEP, STEP + 1, STEP + 2))
        )
        loading.upsert_way_nodes(shortened_df, None, output)
        backfill_release = backfill_map(source_df, None, output)
    assert list_shard_dirs(backfill_release).count("reference_counts") == 1
    stored_map = open_map(spark, output)
    tables = read_map(spark, output)
    for gaps in (stored_map.read(OPEN_GAPS), missing_elements(tables)):
        assert_same_rows(gaps, [("node", STEP + 2, 1, 0), ("relation", STEP, 0, 1)])
    assert_same_rows(stored_map.read(REFERENCE_COUNTS), reference_counts(tables))


def test_recursive_backfill_reads_only_required_shards(spark, tmp_path, configure):
    def make_relation(osm_id, *members):
        return (
            osm_id,
            "relation",
            None,
            None,
            None,
            None,
            [(*member, "") for member in members],
        )

    configure({SHARD_ROWS_SETTING: 10})
    ids = [n * STEP for n in range(N_ELEMENTS)]
    output = f"{tmp_path}/map"
    members = [
        *((n, n, "node", 1, "") for n in ids),
        (STEP, STEP + 1, "relation", 1, ""),
    ]
    tables = MapTables([(n, 1.0, 2.0) for n in ids], [], members, [])
    for name, rows in tables._asdict().items():
        write_table(tmp_path / "plain" / f"map_{name}.parquet", f"map_{name}", rows)
    loading.index_gaps(read_map(spark, f"{tmp_path}/plain"), output)
    # Covers a cycle, a relation missing from the source, and an already loaded relation
    # that must not be traversed.
    source_rows = [
        make_relation(STEP + 1, ("relation", STEP + 2), ("relation", STEP)),
        make_relation(
            STEP + 2, ("relation", STEP + 1), ("relation", STEP + 3), ("node", STEP + 1)
        ),
        make_relation(STEP, ("relation", 9 * STEP + 1)),
        (STEP + 1, "node", 1, 15, None, None, None),
        *(make_relation(n + 1, ("relation", n + 2)) for n in ids if n != STEP),
    ]
    index = index_source(
        frame(spark, "source_elements", source_rows), f"{tmp_path}/index"
    )
    [shard_id] = spark.sql(
        f"SELECT {shard_sql(f'{STEP}L', int(index.notes()['shards']))}"
    ).first()
    files = local(index).glob("*/*/shard=*/*.parquet")
    unrelated_files = [
        file for file in files if file.parent.name != f"shard={shard_id}"
    ]
    with unreadable(unrelated_files), unreadable(
        list_unrelated_shard_files(spark, tmp_path / "map", STEP)
    ):
        indexed_source = read_source(spark, f"{tmp_path}/index")
        backfill_release = backfill_map(
            indexed_source, None, output, until_complete=True
        )
    expected = [("relation", STEP + n, n, n < 3) for n in (1, 2, 3)] + [
        ("node", STEP + 1, 2, True)
    ]
    actual_df = backfill_release.read("elements")[
        "osm_element", "osm_id", "round_no", "in_source"
    ]
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        open_map(spark, output).read(OPEN_GAPS), [("relation", STEP + 3, 0, 1)]
    )


def test_late_file_rewrites_one_history_shard_and_recovers_from_failed_commit(
    spark, sharded, monkeypatch
):
    output = str(sharded)
    tag = "<tag k='name' v='late'/>"
    all_nodes_file = make_map_file_row(5, *(node(n * STEP) for n in range(N_ELEMENTS)))
    record_changes(
        downloads(spark, all_nodes_file, make_map_file_row(9, node(STEP))), output
    )
    late_df = downloads(spark, make_map_file_row(7, node(STEP, 0, tag)))
    with unreadable(list_unrelated_shard_files(spark, sharded, STEP)):
        with monkeypatch.context() as patch:
            patch.setattr(SharedPath, "create_marker", lambda self: None)
            record_changes(late_df, output)
        release = record_changes(late_df, output)
        keys_df = frame(spark, "osm_element string, osm_id long", [("node", STEP)])
        history_df = read_history(spark, output, keys_df)
        entries = plain(
            history_df["file_id", "valid_to", "old_x", "tags_added", "tags_removed"]
        )
    # File 9 was a no-op until the late file was inserted between files 5 and 9.
    assert sorted(entries) == [
        (5, timestamp_at(7), 1, 0, 1),
        (7, timestamp_at(9), 5e5, 1, 0),
        (9, None, 5e5, 0, 1),
    ]
    assert (
        list_shard_dirs(release).count("history")
        == list_shard_dirs(release).count("states")
        == 1
    )
    assert read_map(spark, output).tags.isEmpty()
    assert read_history(spark, output).count() == N_ELEMENTS + 2


def test_history_and_map_are_independent_of_file_arrival_order(
    spark, tmp_path, configure
):
    configure({SHARD_ROWS_SETTING: 500})
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    files = read_table(spark, folder, "map_files")
    for predicate in ("file_id % 3 = 2", "file_id % 3 != 1", "file_id % 3 = 1"):
        record_changes(files.filter(predicate), str(tmp_path), read_map(spark, folder))
    assert_same_rows(
        read_history(spark, str(tmp_path)), slow.map_change_history(folder)
    )
    assert_same_map_tables(read_map(spark, str(tmp_path)), slow.merged(folder))


def test_update_with_changed_inputs_is_not_skipped_as_rerun(spark, stored, monkeypatch):
    monkeypatch.setattr("landloom.plans.layers._built", lambda *_: None)
    monkeypatch.setattr("landloom.plans.layers.write_layers", lambda *_: None)

    def run_update(file, *source_ids):
        rows = [(n, "node", 1, 15, None, None, None) for n in source_ids]
        source_df = frame(spark, "source_elements", rows)
        update_map(downloads(spark, file, file), source_df, None, stored)
        nodes = read_map(spark, stored).nodes.filter("abs(node_id) IN (1, 2)")
        return plain(nodes["node_id", "y"])

    file1 = make_map_file_row(1, node(-1))
    file2 = make_map_file_row(2, node(-1, 1), node(-2))
    assert dict(run_update(file1, 1)).keys() == {-1, 1}
    assert dict(run_update(file1, 1, 2)).keys() == {-1, 1, 2}
    assert dict(run_update(file2, 1, 2)).keys() == {-2, -1, 1, 2}
    assert dict(run_update(file1, 1, 2))[-1] == 0
    run_update(file1, 2, 1, 1)
    assert len(list_releases(spark, stored)) == 8


def test_copy_deduplicates_on_write_but_not_when_counting_rows(
    spark, configure, monkeypatch, tmp_path
):
    configure({SHARD_ROWS_SETTING: "16"})
    ids = [n * STEP for n in range(N_ELEMENTS)]
    rows_by_table = {
        "map_nodes": [(n, 1.0, 2.0) for n in ids],
        "map_way_nodes": [(n, 1, n) for n in ids] * 2,
        "map_members": [(n, n, "way", 1, "") for n in ids] * 2,
        "map_tags": [(n, "way", "k", "v") for n in ids] * 2,
    }
    tables = MapTables(
        *(frame(spark, name, rows) for name, rows in rows_by_table.items())
    )
    count_plans = []
    original_count = type(tables.nodes).count

    def count_spy(df):
        count_plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_count(df)

    monkeypatch.setattr(type(tables.nodes), "count", count_spy)
    release = loading.copy_map(tables, str(tmp_path))
    assert count_plans and not any("Deduplicate" in plan for plan in count_plans)
    assert set(list_shard_dirs(release)) == set(rows_by_table)
    for table, rows in zip(read_map(spark, str(tmp_path)), rows_by_table.values()):
        assert_same_rows(table, set(rows))
