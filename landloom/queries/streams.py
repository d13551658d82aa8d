"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import ELEMENT_KEY
from landloom.operators.maps.merging import summarize_elements
from landloom.queries.crawl import TRIMMED_FETCHES_SQL
from landloom.queries.inputs import read_crawl_tables, listing_files
from landloom.runtime import new_scratch_path
from landloom.sources.archive import read_index
from landloom.sources.map_xml import stream_documents
from landloom.sources.tables import (
    raw_or_table_path,
    read_map,
    read_table,
    stream_parquet,
    table_path,
)
from landloom.streaming import crawl, maps


def _read_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_documents(spark, raw_or_table_path(spark, data_dir, "map_files"))


def _read_fetch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, "page_fetches"), "page_fetches")


def stream_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the map files into empty base tables.

    Return each element with the source file of its current version.
    """
    output_path = new_scratch_path(spark, "map-stream")
    maps.ingest_map(
        _read_document_stream(spark, data_dir), output_path
    ).awaitTermination()
    tables, versions = maps.read_ingested(spark, output_path)
    return summarize_elements(tables, versions.select(*ELEMENT_KEY, "file_id"))


def stream_missing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the map files against the stored map and return the elements still missing."""
    output_path = new_scratch_path(spark, "gap-stream")
    stored_map = read_map(spark, data_dir)
    maps.track_gaps(
        _read_document_stream(spark, data_dir), stored_map, output_path
    ).awaitTermination()
    return maps.read_gaps(spark, output_path)


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log into an archive and return the source fetch of each new listing."""
    output_path = new_scratch_path(spark, "archive")
    inputs = [_read_fetch_stream(spark, data_dir), *read_crawl_tables(spark, data_dir)]
    crawl.archive_new_listings(
        *inputs, output_path, listing_files(spark, data_dir)
    ).awaitTermination()
    return read_index(spark, output_path)


def stream_page_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log and join main documents to the frames fetched after them."""
    output_path = new_scratch_path(spark, "frames")
    rules = read_table(spark, data_dir, "site_rules")
    crawl.pair_frames(
        _read_fetch_stream(spark, data_dir), rules, output_path
    ).awaitTermination()
    return crawl.read_frame_pairs(spark, output_path)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed fetch counts, errors and elapsed time by host, load method and hour."""
    output_path = new_scratch_path(spark, "health")
    crawl.watch_fetch_health(
        _read_fetch_stream(spark, data_dir), output_path
    ).awaitTermination()
    return crawl.read_fetch_health(spark, output_path)


FRAME_PAIRS_SQL = f"""
SELECT m.fetch_id AS main_fetch_id, f.fetch_id AS frame_fetch_id, url, attempt,
    [m.html, f.html] AS html
FROM ({TRIMMED_FETCHES_SQL}) m JOIN ({TRIMMED_FETCHES_SQL}) f USING (url, attempt)
WHERE m.is_framed AND f.is_framed AND m.frame_no = 0 AND f.frame_no = 1
    AND f.fetched_at BETWEEN m.fetched_at AND m.fetched_at + INTERVAL 10 MINUTES
"""

FETCH_HEALTH_SQL = """
SELECT split_part(url, '/', 3) AS host, load_via, date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS n_fetches, count(error) AS n_errors, count(*) FILTER (attempt > 1) AS n_retries,
    sum(elapsed_s) AS total_s, max(elapsed_s) AS max_s
FROM (SELECT DISTINCT * FROM page_fetches) GROUP BY ALL
"""
