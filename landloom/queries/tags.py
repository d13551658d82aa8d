"""Queries for tags, relation members and the feature catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import ELEMENT_KEY, FEATURE_KEY
from landloom.operators.maps import elements, features
from landloom.operators.ranking import number_rows
from landloom.plans.loading import load_catalog
from landloom.runtime import new_scratch_path
from landloom.sources.tables import raw_or_table_path, read_catalog, read_table


def _read_tags_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "map_tags"), read_table(
        spark, data_dir, "map_catalog"
    )


def _read_distinct_arrays(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    source = read_table(spark, data_dir, "source_elements")
    return source.filter(f"size({column}) > 0").select(*ELEMENT_KEY, column).distinct()


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each source element's tags into distinct key-value rows."""
    return elements.build_tag_rows(
        _read_distinct_arrays(spark, data_dir, "tags")
    ).select(FEATURE_KEY)


def explode_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each source way's node list into rows with positions, preserving repeated nodes."""
    return elements.build_way_node_rows(_read_distinct_arrays(spark, data_dir, "refs"))


def member_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each source relation's members, both overall and within their type and role."""
    return elements.build_member_rows(_read_distinct_arrays(spark, data_dir, "members"))


def load_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct (class, feature) catalog pairs with their entry count and class size."""
    entries = read_catalog(
        spark, raw_or_table_path(spark, data_dir, "map_catalog", ".csv")
    )
    return load_catalog(entries, new_scratch_path(spark, "catalog")).read("map_catalog")


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tags that match the catalog and so identify their element as a feature."""
    return features.match_features(*_read_tags_and_catalog(spark, data_dir))


def feature_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layer attribute table: each feature with its element's name and other tags."""
    return features.feature_attributes(*_read_tags_and_catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage, including unlisted values of catalog keys and unused entries."""
    return features.catalog_coverage(*_read_tags_and_catalog(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the distinct stored tags, independent of input row order."""
    tags = read_table(spark, data_dir, "map_tags").distinct()
    return number_rows(tags, FEATURE_KEY, "tag_id").rows.select("tag_id", *FEATURE_KEY)


def approx_tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and approximate distinct element and value counts per tag key."""
    return features.compute_tag_statistics(read_table(spark, data_dir, "map_tags"))


SOURCE_TAGS_SQL = """
SELECT DISTINCT osm_element, osm_id, tag.k AS tag_key, tag.v AS tag_value
FROM (SELECT osm_element, osm_id, unnest(tags) AS tag FROM source_elements)
"""

SOURCE_WAY_NODES_SQL = """
SELECT DISTINCT osm_id AS way_id, generate_subscripts(refs, 1)::INTEGER AS pos,
    unnest(refs) AS node_id
FROM source_elements
"""

SOURCE_MEMBERS_SQL = """
SELECT rel_id, member_no, member.kind AS osm_element, member.ref AS osm_id,
    coalesce(member.role, '') AS osm_role,
    (row_number() OVER (PARTITION BY rel_id, osm_element, osm_role ORDER BY member_no))::INT AS pos
FROM (
    SELECT DISTINCT osm_id AS rel_id, generate_subscripts(members, 1)::INTEGER AS member_no,
        unnest(members) AS member
    FROM source_elements)
"""

DISTINCT_CATALOG_SQL = """
SELECT featureclass, feature, count(*) AS n_entries,
    count(*) OVER (PARTITION BY featureclass) AS class_size
FROM map_catalog WHERE feature IS NOT NULL GROUP BY featureclass, feature
"""

FEATURES_SQL = """
SELECT DISTINCT osm_element, osm_id, tag_key, tag_value
FROM map_tags JOIN map_catalog ON (tag_key = featureclass AND tag_value = feature)
"""

FEATURE_ATTRIBUTES_SQL = f"""
SELECT f.osm_element, f.osm_id, f.tag_key, f.tag_value,
    min(t.tag_value) FILTER (t.tag_key = 'name') AS name,
    coalesce(list({{k: t.tag_key, v: t.tag_value}} ORDER BY t.tag_key, t.tag_value)
        FILTER (t.tag_key != f.tag_key OR t.tag_value != f.tag_value), []) AS other_tags
FROM ({FEATURES_SQL}) f
JOIN (SELECT DISTINCT * FROM map_tags WHERE tag_key IS NOT NULL AND tag_value IS NOT NULL) t
    USING (osm_element, osm_id)
GROUP BY ALL
"""

CATALOG_COVERAGE_SQL = """
WITH listed AS (
    SELECT DISTINCT featureclass AS tag_key, feature AS tag_value, true AS is_listed
    FROM map_catalog WHERE feature IS NOT NULL),
carried AS (
    SELECT tag_key, tag_value, count(DISTINCT (osm_element, osm_id)) AS n FROM map_tags
    WHERE tag_value IS NOT NULL AND tag_key IN (SELECT featureclass FROM map_catalog) GROUP BY ALL)
SELECT tag_key, tag_value, coalesce(n, 0) AS n_elements,
    CASE WHEN n IS NULL THEN 'unused' WHEN is_listed THEN 'matched' ELSE 'unlisted' END AS status,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY tag_key) AS key_share
FROM listed FULL JOIN carried USING (tag_key, tag_value)
"""

TAG_IDS_SQL = """
SELECT row_number() OVER (ORDER BY osm_element, osm_id, tag_key NULLS FIRST, tag_value NULLS FIRST)
    AS tag_id, osm_element, osm_id, tag_key, tag_value
FROM (SELECT DISTINCT * FROM map_tags)
"""
