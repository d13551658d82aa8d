"""Jobs that load map downloads and the feature catalogue."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from landloom.model import DEFAULT_ZONE, ELEMENT_KINDS, MapTables, union_all
from landloom.operators.maps import merging, versions
from landloom.operators.maps.elements import to_base_tables, build_way_node_rows
from landloom.operators.maps.features import deduplicate_catalog
from landloom.runtime import materialize, tidying_up
from landloom.sources.gap_index import build_full_index
from landloom.sources.map_xml import limit_arrow_batch_size, parse_documents
from landloom.sources.releases import Release, publish
from landloom.sources.shards import AffectedShards, materialize_with_affected_shards
from landloom.sources.stored_map import NO_DUPLICATES_METADATA, MapUpdate, publish_map


class IngestBatch(NamedTuple):
    """Parsed downloads: valid ``elements``, their shards (``touched``) and quarantined records."""

    elements: DataFrame
    touched: AffectedShards
    quarantine: DataFrame


def ingest_documents(
    documents: DataFrame,
    kinds: Sequence[str] = ELEMENT_KINDS,
    listed: DataFrame | None = None,
    per_file: bool = False,
) -> IngestBatch:
    """Parse documents and keep the latest version of each valid element, overall or per file.

    A ``file_id`` in ``listed`` with no document is treated as empty and quarantined as malformed.
    """
    validated = versions.with_rejection_reason(parse_documents(documents, kinds))
    latest = versions.drop_superseded(validated, per_file)
    with limit_arrow_batch_size(documents):
        latest, affected_shards = materialize_with_affected_shards(
            latest, "arrived", counts="reason IS NULL"
        )
    quarantine = versions.filter_quarantined(latest)
    if listed is not None:
        empty_files = listed.join(
            latest.filter("osm_element IS NULL"), "file_id", "left_anti"
        )
        quarantine = union_all(
            [quarantine, empty_files.selectExpr("file_id", "'malformed' AS reason")]
        )
    return IngestBatch(versions.filter_usable(latest), affected_shards, quarantine)


def audit_files(documents: DataFrame, output: str) -> Release:
    """Check each download for well-formed XML, count its elements and quarantine malformed files."""

    def build_quarantine(release: Release) -> dict[str, DataFrame]:
        malformed = release.read("audit").filter("status != 'ok'")
        return {
            "quarantine": malformed.selectExpr("file_id", "n_bytes", "status AS reason")
        }

    audit = versions.audit_documents(parse_documents(documents))
    with limit_arrow_batch_size(documents):
        return publish(output, {"audit": audit}, derived=build_quarantine)


@tidying_up()
def resolve_versions(documents: DataFrame, output: str) -> Release:
    """Classify each downloaded element as current, superseded or invalid."""
    with limit_arrow_batch_size(documents):
        validated = materialize(
            versions.with_rejection_reason(parse_documents(documents)), "parsed"
        )
    tables = {
        "status": versions.with_version_status(validated),
        "quarantine": versions.filter_quarantined(validated),
    }
    return publish(output, tables)


@tidying_up()
def load_map(documents: DataFrame, output: str, zone: int = DEFAULT_ZONE) -> Release:
    """Load downloads into the four base tables and quarantine invalid records."""
    latest_elements, _, quarantine = ingest_documents(documents)
    tables = to_base_tables(latest_elements, zone)
    return publish_map(
        output,
        tables,
        {"quarantine": quarantine},
        {"zone": zone, **NO_DUPLICATES_METADATA},
    )


def copy_map(tables: MapTables, output: str, zone: int | None = None) -> Release:
    """Write deduplicated base tables and their UTM zone to a directory that later jobs can update."""
    metadata = {**tables.notes, "zone": tables.zone(zone), **NO_DUPLICATES_METADATA}
    return publish_map(
        output, merging.deduplicate_tables(tables), {}, metadata, sized_like=tables
    )


@tidying_up()
def index_gaps(tables: MapTables, output: str, zone: int | None = None) -> Release:
    """Index a stored map's reference counts so later jobs find missing elements without a full scan.

    Subsequent updates in the output directory maintain ``reference_counts`` and ``open_gaps``.
    A map stored elsewhere is copied there; a map already in that directory is not rewritten.
    """
    update = MapUpdate.begin(tables.nodes.sparkSession, tables, output, zone)
    return update.publish(update.stored, {}, further=build_full_index(update.stored))


@tidying_up()
def merge_map(
    documents: DataFrame,
    tables: MapTables | None,
    output: str,
    zone: int | None = None,
    label: str = "",
) -> Release:
    """Merge new downloads into stored base tables; a reloaded element replaces its old version.

    An in-place update reads and rewrites only the shards of the downloaded elements. A map that
    may contain duplicate rows is deduplicated on its first merge, which requires a full rewrite.
    """
    update = MapUpdate.begin(documents.sparkSession, tables, output, zone)
    latest_elements, affected_shards, quarantine = ingest_documents(documents)
    if update.may_have_repeats:
        update = update.noting(NO_DUPLICATES_METADATA)
        deduplicated = merging.deduplicate_tables(update.stored)
    else:
        update = update.around(affected_shards)
        deduplicated = update.stored
    reports = {
        "actions": merging.classify_merge_actions(update.stored, latest_elements),
        "quarantine": quarantine,
    }
    return update.publish(
        merging.merge_elements(deduplicated, latest_elements, update.zone),
        reports,
        label,
    )


@tidying_up()
def upsert_nodes(
    documents: DataFrame, tables: MapTables | None, output: str, zone: int | None = None
) -> Release:
    """Upsert new downloads into the node table only; ``changes`` records previous node positions.

    An in-place update reads and rewrites only the shards of the downloaded nodes.
    """
    update = MapUpdate.begin(documents.sparkSession, tables, output, zone)
    latest_nodes, affected_shards, quarantine = ingest_documents(documents, ["node"])
    update = update.around(affected_shards)
    stored = update.stored
    changes = materialize(
        merging.compute_node_changes(stored.nodes, latest_nodes, update.zone), "changes"
    )
    upserted = stored._replace(nodes=merging.upsert(stored.nodes, changes, "node_id"))
    return update.publish(upserted, {"changes": changes, "quarantine": quarantine})


@tidying_up()
def upsert_way_nodes(
    documents: DataFrame, tables: MapTables | None, output: str, zone: int | None = None
) -> Release:
    """Upsert new downloads into the way-node table only, removing stale nodes from edited ways.

    ``changes`` contains the new rows and their source files. An in-place update reads and rewrites
    only the shards of the downloaded ways. The rows written contain no duplicates.
    """
    update = MapUpdate.begin(documents.sparkSession, tables, output, zone)
    latest_ways, affected_shards, quarantine = ingest_documents(documents, ["way"])
    update = update.around(affected_shards)
    stored = update.stored
    changes = build_way_node_rows(latest_ways, "file_id")
    existing_rows = (
        stored.way_nodes.distinct() if update.may_have_repeats else stored.way_nodes
    )
    upserted = stored._replace(
        way_nodes=merging.upsert(existing_rows, changes, "way_id")
    )
    return update.publish(upserted, {"changes": changes, "quarantine": quarantine})


def load_catalog(catalog: DataFrame, output: str) -> Release:
    """Write the deduplicated catalogue and report null feature counts per feature class."""
    null_feature_counts = (
        catalog.filter("feature IS NULL").groupBy("featureclass").count()
    )
    tables = {
        "map_catalog": deduplicate_catalog(catalog),
        "without_value": null_feature_counts,
    }
    return publish(output, tables)
