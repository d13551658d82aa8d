"""Queries for missing references and relation hierarchies in the stored map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.operators.maps import gaps
from landloom.sources.tables import read_map, read_table


def missing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elements that are referenced but not loaded, with way and relation reference counts."""
    return gaps.missing_elements(read_map(spark, data_dir))


def reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap index: each element's way and relation reference counts and load status."""
    return gaps.reference_counts(read_map(spark, data_dir))


def batch_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch missing IDs by element type into requests of up to 1,000, with a running total."""
    return gaps.build_request_batches(missing_elements(spark, data_dir))


def relation_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each relation's completeness; check this before relying on its measurements."""
    return gaps.relation_completeness(read_map(spark, data_dir))


def relation_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's descendant relations at any depth, handling cycles."""
    return gaps.relation_descendants(read_table(spark, data_dir, "map_members"))


LOADED_ELEMENTS_SQL = """
SELECT 'node' AS osm_element, node_id AS osm_id FROM map_nodes
UNION SELECT 'way', way_id FROM map_way_nodes
UNION SELECT 'relation', rel_id FROM map_members
"""

MISSING_ELEMENTS_SQL = f"""
SELECT osm_element, osm_id, count(DISTINCT way_id) AS n_ways, count(DISTINCT rel_id) AS n_relations
FROM (
    SELECT 'node' AS osm_element, node_id AS osm_id, way_id, NULL AS rel_id FROM map_way_nodes
    UNION ALL SELECT osm_element, osm_id, NULL, rel_id FROM map_members)
ANTI JOIN ({LOADED_ELEMENTS_SQL}) USING (osm_element, osm_id)
GROUP BY ALL
"""

REFERENCE_COUNTS_SQL = f"""
SELECT osm_element, osm_id, count(DISTINCT way_id) AS n_ways, count(DISTINCT rel_id) AS n_relations,
    count(found) > 0 AS is_loaded
FROM (
    SELECT 'node' AS osm_element, node_id AS osm_id, way_id FROM map_way_nodes
    UNION ALL BY NAME SELECT osm_element, osm_id, rel_id FROM map_members
    UNION ALL BY NAME SELECT *, true AS found FROM ({LOADED_ELEMENTS_SQL}))
GROUP BY ALL
"""

REQUEST_BATCHES_SQL = f"""
SELECT osm_element, (n - 1) // 1000 AS batch_no, list(osm_id ORDER BY osm_id) AS ids,
    max(n) AS done, max(total) AS total
FROM (
    SELECT *, row_number() OVER (PARTITION BY osm_element ORDER BY osm_id) AS n,
        count(*) OVER (PARTITION BY osm_element) AS total
    FROM ({MISSING_ELEMENTS_SQL}))
GROUP BY ALL
"""

RELATION_COMPLETENESS_SQL = f"""
SELECT rel_id, count(*) AS n_members,
    count(*) FILTER (is_missing AND osm_element = 'node') AS missing_nodes,
    count(*) FILTER (is_missing AND osm_element = 'way') AS missing_ways,
    count(*) FILTER (is_missing AND osm_element = 'relation') AS missing_relations,
    count(*) FILTER (is_broken) AS broken_ways,
    NOT bool_or(is_missing OR is_broken) AS is_complete
FROM (
    SELECT DISTINCT rel_id, osm_element, osm_id, n_ways IS NOT NULL AS is_missing,
        osm_element = 'way' AND osm_id IN (
            SELECT way_id FROM map_way_nodes ANTI JOIN map_nodes USING (node_id)) AS is_broken
    FROM map_members LEFT JOIN ({MISSING_ELEMENTS_SQL}) USING (osm_element, osm_id))
GROUP BY rel_id
"""

RELATION_DESCENDANTS_SQL = """
WITH RECURSIVE steps AS (
    SELECT DISTINCT rel_id, osm_id FROM map_members WHERE osm_element = 'relation'),
paths(rel_id, descendant_id, depth) USING KEY (rel_id, descendant_id) AS (
    SELECT rel_id, osm_id, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.rel_id, s.osm_id, p.depth + 1
    FROM paths p JOIN steps s ON s.rel_id = p.descendant_id
    ANTI JOIN recurring.paths known ON known.rel_id = p.rel_id AND known.descendant_id = s.osm_id)
SELECT *, descendant_id IN (SELECT rel_id FROM map_members) AS is_loaded FROM paths
"""
