"""Match tags against the catalogue to identify features and measure catalogue coverage.

All string comparisons are exact. Nothing is trimmed, split or treated as a wildcard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom.model import ELEMENT_KEY, FEATURE_KEY, filter_by_kind
from landloom.runtime import join_lookup, materialize
from landloom.sources.schemas import TAGS

_TAG_COLUMNS = ["tag_key", "tag_value"]

# Theta sketches of 2^14 entries are exact up to that count, with 0.8% average error above it.
_SKETCH_BITS = 14


def _get_catalog_tags(catalog: DataFrame) -> DataFrame:
    entries = catalog.filter("feature IS NOT NULL")
    return entries.selectExpr("featureclass AS tag_key", "feature AS tag_value")


def _filter_tags_by_catalog(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    return tags.join(_get_catalog_tags(catalog), _TAG_COLUMNS, "left_semi")


def deduplicate_catalog(entries: DataFrame) -> DataFrame:
    """Deduplicate entries with a non-null feature, adding their entry count and class size."""
    return (
        entries.filter("feature IS NOT NULL")
        .groupBy("featureclass", "feature")
        .agg(expr("count(*) AS n_entries"))
        .selectExpr("*", "count(*) OVER (PARTITION BY featureclass) AS class_size")
    )


def match_features(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per feature; an element with two catalogued tags yields two rows."""
    return _filter_tags_by_catalog(tags, catalog).select(FEATURE_KEY).distinct()


def collect_element_features(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per element with a ``features`` array, bounded by the catalogue size.

    Geometry is built once per element and only expanded to its features in the final step.
    """
    grouped = _filter_tags_by_catalog(tags, catalog).groupBy(ELEMENT_KEY)
    return grouped.agg(expr("collect_set(struct(tag_key, tag_value)) AS features"))


def get_ids_with_feature(
    tags: DataFrame, catalog: DataFrame, kind: str, name: str, key: str | None = None
) -> DataFrame:
    """Return the distinct ids of elements of ``kind`` that have a feature, as column ``name``.

    If ``key`` is given, only features with that tag key are considered.
    """
    matching = filter_by_kind(_filter_tags_by_catalog(tags, catalog), kind)
    if key is not None:
        matching = matching.filter(col("tag_key") == key)
    return matching.selectExpr(f"osm_id AS {name}").distinct()


def feature_attributes(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each feature with its element's ``name`` and sorted ``other_tags``."""
    element_features = materialize(collect_element_features(tags, catalog), "features")
    return (
        join_lookup(
            tags.dropna(subset=_TAG_COLUMNS),
            element_features.select(ELEMENT_KEY),
            ELEMENT_KEY,
            "left_semi",
        )
        .groupBy(ELEMENT_KEY)
        .agg(
            expr(
                "sort_array(collect_set(struct(tag_key AS k, tag_value AS v))) AS tags"
            )
        )
        .join(element_features, ELEMENT_KEY)
        .selectExpr(*ELEMENT_KEY, "tags", f"explode(CAST(features AS {TAGS})) AS own")
        .selectExpr(
            *ELEMENT_KEY,
            "own.k AS tag_key",
            "own.v AS tag_value",
            "get(tags, int(array_position(tags.k, 'name')) - 1).v AS name",
            "array_remove(tags, own) AS other_tags",
        )
    )


def catalog_coverage(tags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report the usage of each catalogued tag and of each unlisted value under a catalogued key."""
    catalog_tags = _get_catalog_tags(catalog)
    observed_tags = (
        tags.filter("tag_value IS NOT NULL")
        .join(catalog.selectExpr("featureclass AS tag_key"), "tag_key", "left_semi")
        .distinct()
        .selectExpr(*_TAG_COLUMNS, "false AS is_listed")
    )
    tag_counts = (
        observed_tags.union(catalog_tags.selectExpr("*", "true"))
        .groupBy(_TAG_COLUMNS)
        .agg(
            expr("count_if(NOT is_listed) AS n_elements"),
            expr("any(is_listed) AS listed"),
        )
    )
    key_totals = tag_counts.groupBy("tag_key").agg(
        F.sum("n_elements").alias("key_total")
    )
    return join_lookup(tag_counts, key_totals, "tag_key").selectExpr(
        *_TAG_COLUMNS,
        "n_elements",
        "IF(listed, IF(n_elements > 0, 'matched', 'unused'), 'unlisted') AS status",
        "try_divide(n_elements, key_total) AS key_share",
    )


def compute_tag_statistics(tags: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct element and value counts per key in one pass.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect them.
    """

    def approx_distinct_sql(hash_sql: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({hash_sql}, {_SKETCH_BITS}))"

    return (
        tags.filter("tag_key IS NOT NULL")
        .groupBy("tag_key")
        .agg(
            expr("count(*) AS n_rows"),
            expr(approx_distinct_sql("xxhash64(osm_element, osm_id)")).alias(
                "approx_elements"
            ),
            expr(
                approx_distinct_sql("nvl2(tag_value, xxhash64(tag_value), NULL)")
            ).alias("approx_values"),
        )
    )
