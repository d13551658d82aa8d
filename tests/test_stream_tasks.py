"""Test that listing stream parallelism depends on page count, not state partition count."""

from landloom.queries.inputs import read_crawl_tables, listing_files
from landloom.sources.archive import read_index
from landloom.sources.tables import stream_parquet, table_path
from landloom.streaming import crawl
from tests.support import assert_same_rows


def test_distributes_pages_across_tasks_with_single_state_partition(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    def run_archive_stream(output):
        stream_df = stream_parquet(
            spark, table_path(awkward_dir, "page_fetches"), "page_fetches"
        )
        inputs = [
            *read_crawl_tables(spark, awkward_dir),
            output,
            listing_files(spark, awkward_dir),
        ]
        query = crawl.archive_new_listings(stream_df, *inputs, state_partitions=1)
        query.awaitTermination()
        return query, read_index(spark, output)

    file_counts = []
    original_append = crawl.append_listings

    def append_spy(output, saved_df, *args, **kwargs):
        file_counts.append(len(saved_df.inputFiles()))
        return original_append(output, saved_df, *args, **kwargs)

    monkeypatch.setattr(crawl, "append_listings", append_spy)
    _, expected_df = run_archive_stream(f"{tmp_path}/few")
    assert file_counts[0] > 1

    monkeypatch.setattr(crawl, "_PAGES_PER_TASK", 5)
    query, actual_df = run_archive_stream(f"{tmp_path}/many")
    assert_same_rows(actual_df, expected_df)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 1
    query.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
