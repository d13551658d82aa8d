"""Shared readers that load query inputs from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import MapTables, Source, SourceIndex
from landloom.operators.maps.features import collect_element_features
from landloom.plans.extracts import index_source
from landloom.runtime import new_scratch_path
from landloom.sources.archive import read_listing_files
from landloom.sources.map_xml import read_documents
from landloom.sources.source_index import read_source
from landloom.sources.tables import raw_or_table_path, read_map, read_table


def read_map_source(spark: SparkSession, data_dir: str) -> Source:
    """Read the source index from the ``source_elements`` directory, falling back to the table."""
    return read_source(spark, raw_or_table_path(spark, data_dir, "source_elements"))


def source_index(spark: SparkSession, data_dir: str) -> SourceIndex:
    """Return the source index, building it if the data directory does not contain one."""
    source = read_map_source(spark, data_dir)
    if isinstance(source, SourceIndex):
        return source
    output = new_scratch_path(spark, "source-index")
    index_source(source, output)
    return read_source(spark, output)


def read_map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read XML downloads from the ``map_files`` directory, falling back to the table."""
    return read_documents(spark, raw_or_table_path(spark, data_dir, "map_files"))


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON files from the ``listing_files`` directory, falling back to the table."""
    return read_listing_files(
        spark, raw_or_table_path(spark, data_dir, "listing_files")
    )


def read_map_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[MapTables, DataFrame]:
    """Read the stored base tables and the feature catalogue."""
    return read_map(spark, data_dir), read_table(spark, data_dir, "map_catalog")


def read_map_and_feature_elements(
    spark: SparkSession, data_dir: str
) -> tuple[MapTables, DataFrame]:
    """Return the stored base tables and the elements that match a catalogue feature."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    return tables, collect_element_features(tables.tags, catalog)


def read_crawl_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the search templates, site rules and fetch log."""
    table_names = ["search_templates", "site_rules", "page_fetches"]
    return [read_table(spark, data_dir, name) for name in table_names]
