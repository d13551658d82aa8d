"""Jobs that index and tile the map source, and extract its elements into base tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.model import (
    DEFAULT_ZONE,
    ELEMENT_KEY,
    ELEMENT_KINDS,
    Box,
    MapTables,
    Source,
    TagFilter,
    source_elements,
)
from landloom.operators.maps import extracts, indexing, merging
from landloom.operators.maps.elements import (
    with_position_and_counts,
    split_projectable,
    to_base_tables,
)
from landloom.operators.maps.gaps import mark_loaded
from landloom.operators.maps.tiles import assign_to_tiles, get_intersecting_tile_ranges
from landloom.operators.maps.versions import CONTENT_COLUMNS
from landloom.runtime import materialize, tidying_up
from landloom.sources.gap_index import open_gaps
from landloom.sources.releases import Release, publish
from landloom.sources.shards import materialize_with_affected_shards
from landloom.sources.source_index import filter_by_tiles, publish_source
from landloom.sources.stored_map import NO_DUPLICATES_METADATA, MapUpdate, publish_map

_QUARANTINE_COLUMNS = [*ELEMENT_KEY, "lat", "lon", "reason"]


@tidying_up()
def index_source(source: DataFrame, output: str) -> Release:
    """Index the source so that extracts and backfills avoid a full scan.

    ``elements`` holds the deduplicated elements and ``parents`` the ways and relations that
    reference them, both partitioned by kind and id range. ``tags`` holds each tag with its
    element's bounding box, organized by key and location. Downstream jobs can use the output
    folder as their source.
    """
    elements = materialize(source.dropDuplicates(ELEMENT_KEY), "elements")
    parents = indexing.build_parent_rows(elements, elements)
    tags = materialize(indexing.build_tag_index(elements, parents), "tags")
    return publish_source(
        output, {"elements": elements, "parents": parents, "tags": tags}
    )


@tidying_up()
def split_source(source: DataFrame, output: str) -> Release:
    """Partition the source into self-contained quarter-degree tiles.

    ``tiles`` holds full element records, with a null tile for elements outside every tile.
    ``elements`` holds the deduplicated elements partitioned by kind and id range, so downstream
    jobs can use the output folder as their source.
    """
    elements = materialize(source.dropDuplicates(ELEMENT_KEY), "elements")
    tiles = materialize(assign_to_tiles(elements), "tiles")
    return publish_source(output, {"elements": elements, "tiles": tiles})


@tidying_up()
def fetch_box(
    tiles: DataFrame, box: Box, filters: Sequence[TagFilter], output: str
) -> Release:
    """Write filter matches in ``box`` and their related elements, reading only intersecting tiles."""
    candidates = filter_by_tiles(tiles, *get_intersecting_tile_ranges(box))
    fetched = extracts.fetch(candidates, extracts.region(candidates, filters, box))
    return publish(output, {"source_elements": fetched.drop("in_source")})


@tidying_up()
def fetch_ids(source: Source, kind: str, ids: Sequence[int], output: str) -> Release:
    """Write the source elements with the given kind and ids, and their children, unchanged."""
    if kind not in ELEMENT_KINDS:
        raise ValueError(
            f"kind must be one of {', '.join(ELEMENT_KINDS)}, not {kind!r}"
        )
    rows = [(kind, osm_id) for osm_id in ids]
    schema = "osm_element string, osm_id bigint"
    requested = source_elements(source).sparkSession.createDataFrame(rows, schema)
    return publish(
        output, {"source_elements": extracts.fetch_with_children(source, requested)}
    )


@tidying_up()
def extract_region(
    source: Source,
    box: Box,
    filters: Sequence[TagFilter],
    output: str,
    zone: int = DEFAULT_ZONE,
) -> Release:
    """Store filter matches in ``box`` and their related elements, with one backfill pass.

    In addition to the base tables, ``elements`` records why each element was included, ``gaps``
    lists those still missing, and ``quarantine`` lists the nodes that could not be projected.
    """
    requested = extracts.region(source, filters, box, backfill=True)
    elements = materialize(
        extracts.fetch(source, requested).drop("in_source"), "extract"
    )
    projectable, rejected = split_projectable(elements)
    reports = {
        "elements": with_position_and_counts(elements, zone).drop(*CONTENT_COLUMNS),
        "gaps": extracts.find_gaps(projectable),
        "quarantine": rejected.select(_QUARANTINE_COLUMNS),
    }
    metadata = {"zone": zone, **NO_DUPLICATES_METADATA}
    return publish_map(output, to_base_tables(projectable, zone), reports, metadata)


@tidying_up()
def backfill_map(
    source: Source,
    tables: MapTables | None,
    output: str,
    zone: int | None = None,
    until_complete: bool = False,
    label: str = "",
) -> Release:
    """Backfill a stored map's gaps from the source, in one pass or until no more can be filled.

    Fetched elements are upserted as whole records. Nodes that cannot be projected are written to
    ``quarantine`` and do not replace stored ones. ``not_in_source`` lists the unresolved gaps.
    After index-gaps has run, a single pass reads only the map shards it updates. A complete
    backfill from an index or tiles also reads the shards of any nested relations it encounters.
    """
    update = MapUpdate.begin(source_elements(source).sparkSession, tables, output, zone)
    gaps = open_gaps(update.folder, update.stored)
    fetched = extracts.backfill(
        source,
        update.stored,
        until_complete,
        gaps,
        lambda shards: update.around(shards).stored,
    )
    if not until_complete:
        fetched = fetched.filter("is_gap OR in_source")
    fetched, affected_shards = materialize_with_affected_shards(fetched, "fetched")
    update = update.around(affected_shards)
    projectable, rejected = split_projectable(fetched.filter("in_source"))
    elements = mark_loaded(
        with_position_and_counts(fetched, update.zone).drop(*CONTENT_COLUMNS),
        update.stored,
        "was_loaded",
    )
    elements = materialize(elements, "backfilled")
    reports = {
        "elements": elements,
        "not_in_source": elements.filter("NOT in_source AND NOT was_loaded").select(
            ELEMENT_KEY
        ),
        "quarantine": rejected.select(_QUARANTINE_COLUMNS),
    }
    merged = merging.merge_elements(update.stored, projectable, update.zone)
    return update.publish(merged, reports, label)
