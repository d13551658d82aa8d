"""Queries for regional extracts and backfills from the map source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landloom.model import ELEMENT_KEY, TILE_KEY, Box, TagFilter
from landloom.operators.maps.elements import with_counts
from landloom.operators.maps.extracts import fetch, region, select_in_box
from landloom.operators.maps.indexing import PARENT_KEY
from landloom.plans import extracts
from landloom.queries.inputs import read_map_source, source_index
from landloom.runtime import new_scratch_path
from landloom.sources.source_index import read_tiles
from landloom.sources.tables import read_map, read_table

# Bounding box of the study region in degrees, and the tag keys for transport and amenities.
REGION = Box(
    left=12.0791287135, bottom=46.9442948152, right=13.993706353, top=48.0379534738
)
AMENITY_KEYS = (
    "highway",
    "busway",
    "aerialway",
    "railway",
    "public_transport",
    "sport",
    "leisure",
    "tourism",
    "shop",
    "amenity",
    "office",
)
TRANSIT_FILTER = TagFilter("public_transport")


def select_by_tag_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the public transport and ``building=yes`` elements that intersect the region."""
    source = read_map_source(spark, data_dir)
    return select_in_box(source, [TRANSIT_FILTER, TagFilter("building", "yes")], REGION)


def expand_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's public transport elements, their parents and those elements' children."""
    source = read_map_source(spark, data_dir)
    expanded = region(source, [TRANSIT_FILTER], REGION)
    return fetch(source, expanded.drop("filters")).select(*ELEMENT_KEY, "stage")


def _run_extract(
    spark: SparkSession, data_dir: str, filters: Sequence[TagFilter]
) -> DataFrame:
    source = read_map_source(spark, data_dir)
    output = new_scratch_path(spark, "map")
    return extracts.extract_region(source, REGION, filters, output).read("elements")


def extract_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region's public transport into base tables and return the loaded elements."""
    elements = _run_extract(spark, data_dir, [TRANSIT_FILTER])
    return elements.select(*ELEMENT_KEY, "stage", "x", "y", "n_refs", "n_tags")


def multi_filter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one extract for all amenity keys and return each element with the keys that included it."""
    elements = _run_extract(spark, data_dir, [TagFilter(key) for key in AMENITY_KEYS])
    return elements.selectExpr(
        *ELEMENT_KEY, "filters", "stage = 'selected' AS is_selected"
    )


def _run_backfill(
    spark: SparkSession, data_dir: str, until_complete: bool
) -> DataFrame:
    source = read_map_source(spark, data_dir)
    stored = read_map(spark, data_dir)
    output = new_scratch_path(spark, "map")
    release = extracts.backfill_map(
        source, stored, output, until_complete=until_complete
    )
    return release.read("elements")


def backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one backfill pass and return the status of each missing element and fetched child."""
    status_expr = """IF(is_gap, IF(in_source, 'filled', 'not_in_source'),
                           IF(was_loaded, 'child_replaced', 'child_added')) AS status"""
    n_tags_expr = "IF(in_source, n_tags, NULL) AS n_tags"
    elements = _run_backfill(spark, data_dir, until_complete=False)
    return elements.selectExpr(*ELEMENT_KEY, status_expr, "x", "y", n_tags_expr)


def backfill_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill until only elements absent from the source are missing; return all requested elements."""
    elements = _run_backfill(spark, data_dir, until_complete=True).filter(
        "NOT was_loaded"
    )
    return elements.select(*ELEMENT_KEY, "round_no", "in_source")


def element_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the source and return each element with every way and relation that references it."""
    return source_index(spark, data_dir).parents.select(*ELEMENT_KEY, *PARENT_KEY)


def tag_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the source and return each tag with its element's bounding box in degrees."""
    return source_index(spark, data_dir).tags.drop("shard")


def split_source_into_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the source into self-contained tiles and return the elements in each tile."""
    output = new_scratch_path(spark, "tiles")
    extracts.split_source(read_table(spark, data_dir, "source_elements"), output)
    tile_elements = with_counts(read_tiles(spark, output))
    return tile_elements.select(
        *TILE_KEY, *ELEMENT_KEY, "is_inside", "n_refs", "n_tags"
    )


ELEMENT_PARENTS_SQL = """
SELECT 'node' AS osm_element, unnest(refs) AS osm_id, 'way' AS parent_element, s.osm_id AS parent_id
FROM source_elements s WHERE s.osm_element = 'way'
UNION
SELECT member.kind, member.ref, 'relation', osm_id
FROM (SELECT osm_id, unnest(members) AS member FROM source_elements WHERE osm_element = 'relation')
"""

TAG_EXTENTS_SQL = f"""
WITH parents AS ({ELEMENT_PARENTS_SQL}), nodes AS (
    SELECT osm_element, osm_id, lon, lat FROM source_elements
    WHERE osm_element = 'node' AND isfinite(lon) AND isfinite(lat)
), parts AS (
    FROM nodes UNION
    SELECT parent_element, parent_id, lon, lat FROM parents JOIN nodes USING (osm_element, osm_id)
    WHERE parent_element = 'way'
), spots AS (
    FROM parts UNION
    SELECT parent_element, parent_id, lon, lat FROM parents JOIN parts USING (osm_element, osm_id)
    WHERE parent_element = 'relation'
)
SELECT osm_element, osm_id, tag.k AS tag_key, tag.v AS tag_value,
    min(lon) AS min_x, min(lat) AS min_y, max(lon) AS max_x, max(lat) AS max_y
FROM (SELECT osm_element, osm_id, unnest(tags) AS tag FROM source_elements)
JOIN spots USING (osm_element, osm_id) GROUP BY ALL
"""
