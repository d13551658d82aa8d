"""Tests for physical plan and runtime properties that affect scalability on a cluster."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from landloom import runtime
from landloom.model import Box
from landloom.operators.crawl import pages
from landloom.operators.crawl.links import extract_crawl_metadata
from landloom.operators.crawl.seeds import expand_templates
from landloom.operators.maps.layer_reports import filter_by_window, get_layer_bounds
from landloom.plans.layers import build_layers
from landloom.queries.by_name import all_queries
from landloom.queries.inputs import read_crawl_tables, read_map_and_catalog
from landloom.sources.layers import read_layers
from landloom.sources.positions import with_row_positions
from tests.support import assert_same_rows, frame


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query(spark, awkward_dir):
    return lambda name: all_queries()[name](spark, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_ways",
        "route_members",
        "points_layer",
        "reproject_grid_points",
        "extract_links",
        "html_table_rows",
        "listing_nearest_stop",
        "listing_surroundings",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(
    name, query, plan_of
):
    plan = plan_of(query(name))
    for node in (
        "EvalPython",
        "InArrow",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert node not in plan


def test_prunes_unused_work_and_pushes_down_filters(query, plan_of):
    assert "html" not in plan_of(query("approx_fetch_time_quantiles"))
    assert "collect_list" not in plan_of(query("role_counts"))
    assert "merge_lines" not in plan_of(query("layer_window_query"))
    assert "Window" not in plan_of(query("member_positions"))
    assert "EqualTo(osm_element,node)" in plan_of(query("points_layer"))


@pytest.mark.parametrize("max_rows", [100, 0])
def test_documents_are_scanned_once_and_never_shuffled(
    spark, awkward_dir, plan_of, monkeypatch, max_rows
):
    monkeypatch.setattr(runtime, "_SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_rows)
    plan = plan_of(extract_crawl_metadata(*read_crawl_tables(spark, awkward_dir)).log)
    assert plan.count("page_fetches.parquet") == 1
    assert plan.count("BroadcastHashJoin ExistenceJoin") == 1
    shuffle_keys = re.findall(r"\w+partitioning\((\w+)", plan, re.IGNORECASE)
    assert shuffle_keys == ([] if max_rows else ["wanted_word"])


@pytest.mark.parametrize("is_filtered", [True, False])
def test_document_lookup_scans_once_with_or_without_prefilter(
    spark, awkward_dir, plan_of, monkeypatch, is_filtered
):
    _, rules, fetches = read_crawl_tables(spark, awkward_dir)
    expected_df = pages.assemble_pages(fetches, rules)
    indexed_df = with_row_positions(fetches)
    attempts_df = pages.get_latest_attempts(
        indexed_df.selectExpr("*", "nvl2(html, place, NULL) AS document"), rules
    )
    attempts_df = attempts_df.selectExpr(
        "* EXCEPT (main, frame)", "array_compact(array(main, frame)) places"
    )
    if not is_filtered:
        monkeypatch.setattr(pages, "rows_at", lambda df, _: df)
    actual_df = pages.with_documents(
        runtime.materialize(attempts_df, "tries"), indexed_df
    )
    assert plan_of(actual_df).count("page_fetches.parquet") == 1
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_prefilter_applies_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(runtime, "BLOOM_WORDS", 211)
    filtered_df = runtime.prefilter(spark.range(100_000), spark.range(1000), 1000, "id")
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 3000
    )


def test_extract_scans_source_at_most_six_times(query, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    query("extract_region")
    scans = re.findall(r"Relation \[osm_id#\w+,osm_element#\w+,lat#", "".join(plans))
    assert 0 < len(scans) <= 6


def test_bounding_box_filter_is_pushed_down_to_layer_scans(
    spark, awkward_dir, tmp_path, plan_of
):
    build_layers(*read_map_and_catalog(spark, awkward_dir), str(tmp_path))
    plan = plan_of(
        filter_by_window(
            get_layer_bounds(read_layers(spark, str(tmp_path))), Box(1, 2, 3, 4)
        )
    )
    assert plan.count("LessThanOrEqual(min_x,3.0)") == 3
    assert "geometry" not in plan


def test_join_to_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(200_000).selectExpr("IF(id % 10 > 0, 0, id) AS key", "id")
    joined_df = runtime.join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), "key", "left"
    )
    agg_df = joined_df.agg(F.max("count"), F.max("id"))
    assert agg_df.collect() == [(180_001, 199_999)]
    assert "skew=true" in plan_of(agg_df)


@pytest.mark.parametrize("name", ["expand_selection", "crawl_listing_archive"])
def test_results_are_unchanged_with_broadcast_disabled(
    name, query, result_of, configure, monkeypatch
):
    expected = result_of(name)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(query(name), expected)


def test_large_search_template_is_fully_expanded(spark):
    numbers = [str(n) for n in range(31)]
    template = (
        1,
        "https://c.example/{a}/{b}?page={c}",
        [(name, numbers) for name in "abc"],
    )
    seeds = expand_templates(frame(spark, "search_templates", [template]))
    assert_same_rows(seeds.groupBy("page_no").count(), [(n, 31**2) for n in range(31)])


def test_temp_tables_use_checkpoint_dir_and_are_deleted_after_job(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = runtime.materialize(spark.range(3), "lasting")
    with runtime.tidying_up():
        runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(3), "passing")
        )
        assert list(checkpoint_dir.glob("*/passing-*"))
    assert not list(checkpoint_dir.glob("*/passing-*"))
    assert retained_df.count() == 3
