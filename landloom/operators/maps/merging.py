"""Upserts into the base tables: an incoming element replaces all stored rows with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from landloom.model import ELEMENT_KEY, MapTables, union_with_table_name
from landloom.operators.maps.elements import build_node_rows, to_base_tables


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate member rows after replacing null roles with empty strings."""
    return members.fillna("", ["osm_role"]).distinct()


def merge_elements(stored: MapTables, incoming: DataFrame, zone: int) -> MapTables:
    """Upsert ``incoming`` elements, fully replacing their stored tags, node lists and members."""
    return stored.replacing(incoming, to_base_tables(incoming, zone))


def deduplicate_tables(tables: MapTables) -> MapTables:
    """Drop duplicate rows written by earlier loads."""
    nodes, way_nodes, members, tags = tables
    return MapTables(
        nodes, way_nodes.distinct(), deduplicate_members(members), tags.distinct()
    )


def union_base_tables(tables: MapTables, *extra_columns: str) -> DataFrame:
    """Union the four base tables, labelling each row with its ``base_table`` and owning element."""
    tables_by_name = {
        "nodes": tables.nodes.selectExpr(
            "'node' AS osm_element", "node_id AS osm_id", "x", "y", *extra_columns
        ),
        "way_nodes": tables.way_nodes.selectExpr(
            "'way' AS osm_element",
            "way_id AS osm_id",
            "pos",
            "'node' AS ref_element",
            "node_id AS ref_id",
            *extra_columns,
        ),
        "members": tables.members.selectExpr(
            "'relation' AS osm_element",
            "rel_id AS osm_id",
            "pos",
            "osm_element AS ref_element",
            "osm_id AS ref_id",
            "osm_role",
            *extra_columns,
        ),
        "tags": tables.tags,
    }
    return union_with_table_name(tables_by_name, "base_table")


def classify_merge_actions(stored: MapTables, incoming: DataFrame) -> DataFrame:
    """Classify each incoming element as ``replaced`` if it has stored rows, else ``inserted``."""
    existing_rows = union_base_tables(stored.only(incoming))
    return (
        incoming.selectExpr(*ELEMENT_KEY, "false AS was_stored")
        .union(existing_rows.selectExpr(*ELEMENT_KEY, "true"))
        .groupBy(ELEMENT_KEY)
        .agg(expr("IF(bool_or(was_stored), 'replaced', 'inserted') AS action"))
    )


def summarize_elements(tables: MapTables, metadata: DataFrame) -> DataFrame:
    """Return the position and row counts of each element in ``tables`` or ``metadata``."""
    grouped = union_base_tables(tables).groupBy(ELEMENT_KEY)
    counts = grouped.agg(
        F.max("x").alias("x"),
        F.max("y").alias("y"),
        count("ref_id").alias("n_refs"),
        expr("count_if(base_table = 'tags') AS n_tags"),
    )
    return metadata.join(counts, ELEMENT_KEY, "full").fillna(0, ["n_refs", "n_tags"])


def compute_node_changes(
    stored: DataFrame, incoming: DataFrame, zone: int
) -> DataFrame:
    """Return each incoming node's new position, merge ``action``, source file and old position."""
    new_nodes = build_node_rows(incoming, zone, "file_id")
    old_nodes = stored.selectExpr("node_id", "x AS old_x", "y AS old_y").join(
        new_nodes, "node_id", "left_semi"
    )
    action_sql = "IF(old_x IS NULL, 'inserted', 'updated') AS action"
    joined = new_nodes.join(old_nodes, "node_id", "left")
    return joined.selectExpr(
        "node_id", "x", "y", action_sql, "file_id", "old_x", "old_y"
    )


def upsert(stored: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Upsert ``new_rows`` into ``stored``, replacing all rows with a matching ``key``."""
    return stored.join(new_rows, key, "left_anti").unionByName(
        new_rows.select(stored.columns)
    )
