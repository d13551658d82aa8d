"""Queries that parse map files and load them into base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import filter_by_kind
from landloom.operators.maps.elements import way_kind
from landloom.operators.maps.merging import union_base_tables, summarize_elements
from landloom.plans import history, loading
from landloom.queries.inputs import read_map_documents
from landloom.runtime import materialize, new_scratch_path
from landloom.sources.map_xml import limit_arrow_batch_size, parse_documents
from landloom.sources.tables import read_map


def _scan_elements(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    documents = read_map_documents(spark, data_dir)
    with limit_arrow_batch_size(documents):
        return materialize(
            filter_by_kind(parse_documents(documents, [kind]), kind), "parsed"
        )


def scan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed nodes from well-formed map files, with tags in document order."""
    nodes = _scan_elements(spark, data_dir, "node")
    return nodes.selectExpr("file_id", "seq", "osm_id AS node_id", "lat", "lon", "tags")


def scan_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ways from well-formed map files, with their node ids and whether they are closed."""
    ways = _scan_elements(spark, data_dir, "way").withColumn(
        "way_kind", way_kind("refs")
    )
    return ways.selectExpr(
        "file_id", "seq", "osm_id AS way_id", "refs", "way_kind", "tags"
    )


def scan_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse relations from well-formed map files, with members and tags in document order."""
    relations = _scan_elements(spark, data_dir, "relation")
    return relations.selectExpr("file_id", "seq", "osm_id AS rel_id", "members", "tags")


def audit_map_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each map file's size, element counts and whether it is well-formed."""
    output_path = new_scratch_path(spark, "audit")
    return loading.audit_files(read_map_documents(spark, data_dir), output_path).read(
        "audit"
    )


def resolve_element_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each element occurrence as current, superseded or invalid (with the reason)."""
    output_path = new_scratch_path(spark, "versions")
    return loading.resolve_versions(
        read_map_documents(spark, data_dir), output_path
    ).read("status")


def load_map_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map files and return the union of the four resulting base tables."""
    output_path = new_scratch_path(spark, "map")
    loading.load_map(read_map_documents(spark, data_dir), output_path)
    return union_base_tables(read_map(spark, output_path))


def merge_map_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge map files into a copy of the stored map and return each element's merge action."""
    output_path = new_scratch_path(spark, "map")
    release = loading.merge_map(
        read_map_documents(spark, data_dir), read_map(spark, data_dir), output_path
    )
    summary = summarize_elements(read_map(spark, output_path), release.read("actions"))
    return summary.fillna("kept", ["action"])


def upsert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert nodes from the map files and return all nodes with new and previous coordinates."""
    documents = read_map_documents(spark, data_dir)
    output_path = new_scratch_path(spark, "nodes")
    changes = loading.upsert_nodes(
        documents, read_map(spark, data_dir), output_path
    ).read("changes")
    nodes = read_map(spark, output_path).nodes.join(
        changes.drop("x", "y"), "node_id", "left"
    )
    return nodes.fillna("kept", ["action"])


def upsert_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the full node list of each way in the map files and return all way nodes."""
    documents = read_map_documents(spark, data_dir)
    output_path = new_scratch_path(spark, "way-nodes")
    changes = loading.upsert_way_nodes(
        documents, read_map(spark, data_dir), output_path
    ).read("changes")
    way_nodes = read_map(spark, output_path).way_nodes
    return way_nodes.join(changes, way_nodes.columns, "left")


def map_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply map files to a copy of the stored map and return what each file changed and when."""
    output_path = new_scratch_path(spark, "history")
    history.record_changes(
        read_map_documents(spark, data_dir), output_path, read_map(spark, data_dir)
    )
    return history.read_history(spark, output_path)
