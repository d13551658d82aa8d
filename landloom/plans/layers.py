"""Jobs that build, refresh and export the point, line and polygon layers."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landloom.functions.utm import zone_srid
from landloom.model import (
    DEFAULT_ZONE,
    ELEMENT_KEY,
    Layers,
    MapTables,
    Source,
    source_elements,
)
from landloom.operators.maps import layer_reports, layers, refresh
from landloom.operators.maps.elements import split_projectable
from landloom.operators.maps.gaps import missing_elements
from landloom.operators.maps.land_cover import CELL_METRES, compute_land_cover
from landloom.operators.maps.merging import merge_elements
from landloom.operators.maps.zones import layers_by_zone
from landloom.plans import loading
from landloom.plans.extracts import backfill_map
from landloom.runtime import run_concurrently, materialize, tidying_up
from landloom.sources.gap_index import open_gaps
from landloom.sources.layers import cluster_for_write, read_layers, write_layers
from landloom.sources.positions import compute_fingerprints
from landloom.sources.releases import Release, publish, find_latest_release
from landloom.sources.stored_map import MapUpdate, open_map
from landloom.sources.tables import read_map


def _built(
    tables: MapTables, catalog: DataFrame, zone: int | None, legacy: bool = False
) -> Layers:
    srid = zone_srid(tables.zone(zone))
    return cluster_for_write(layers.build_layers(tables, catalog, legacy)).with_srid(
        srid
    )


@tidying_up()
def build_layers(
    tables: MapTables,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
    legacy: bool = False,
) -> Release:
    """Build the three layers from the base tables, using the tables' UTM zone."""
    return write_layers(output, _built(tables, catalog, zone, legacy))


@tidying_up()
def build_layers_by_zone(source: DataFrame, catalog: DataFrame, output: str) -> Release:
    """Build layers from a worldwide source, partitioned by UTM zone and hemisphere."""
    projectable, rejected = split_projectable(
        materialize(source.dropDuplicates(ELEMENT_KEY), "elements")
    )
    built_layers = cluster_for_write(layers_by_zone(projectable, catalog), "srid")
    quarantine = rejected.select(*ELEMENT_KEY, "lat", "lon", "reason")
    return write_layers(output, built_layers, {"quarantine": quarantine}, "srid")


@tidying_up()
def build_grid(
    tables: MapTables,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
    cell_size: float = CELL_METRES,
) -> Release:
    """Write the place count, line length and covered area per square grid cell and feature key."""
    metadata = {"cell_size": float(cell_size), "srid": zone_srid(tables.zone(zone))}
    metadata_columns = {name: lit(value) for name, value in metadata.items()}
    grid = compute_land_cover(tables, catalog, cell_size).withColumns(metadata_columns)
    return publish(output, {"grid": grid}, notes=metadata)


@tidying_up()
def update_map(
    documents: DataFrame,
    source: Source,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
) -> Release:
    """Update the map in the output folder: merge downloads, backfill once, and build ``layers``.

    Releases are labelled with a fingerprint of the distinct downloads and the source. If the
    latest release has this run's label, the run resumes from that step, so it neither overwrites
    its own backfill nor runs an extra backfill pass. Otherwise, all steps are run.
    """
    spark = documents.sparkSession
    zone = MapUpdate.begin(spark, None, output, zone).zone
    download_hashes = documents.selectExpr(
        "xxhash64(file_id, fetched_at, xml) AS part"
    ).distinct()
    input_hashes = download_hashes.union(compute_fingerprints(source_elements(source)))
    [fingerprint] = input_hashes.selectExpr("hex(nvl(bit_xor(part), 0))").first()
    latest_label = getattr(find_latest_release(spark, output), "label", None)
    if latest_label not in (f"merged-{fingerprint}", f"filled-{fingerprint}"):
        loading.merge_map(documents, None, output, zone, f"merged-{fingerprint}")
    if latest_label != f"filled-{fingerprint}":
        backfill_map(source, None, output, label=f"filled-{fingerprint}")
    tables = read_map(spark, output)
    reports = {"gaps": open_gaps(open_map(spark, output), tables)}
    return write_layers(f"{output}/layers", _built(tables, catalog, zone), reports)


@tidying_up()
def files_to_layers(
    documents: DataFrame, catalog: DataFrame, output: str, zone: int = DEFAULT_ZONE
) -> Release:
    """Run the full map pipeline, writing ``catalog``, ``map`` and ``layers`` under ``output``.

    The layers release includes ``gaps``, the referenced elements missing from all downloads.
    """
    spark = documents.sparkSession
    catalog_release, _ = run_concurrently(
        spark,
        lambda: loading.load_catalog(catalog, f"{output}/catalog"),
        lambda: loading.load_map(documents, f"{output}/map", zone),
    )
    tables = read_map(spark, f"{output}/map")
    built_layers = _built(tables, catalog_release.read("map_catalog"), zone)
    return write_layers(
        f"{output}/layers", built_layers, {"gaps": missing_elements(tables)}
    )


@tidying_up()
def refresh_layers(
    documents: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
) -> Release:
    """Incrementally refresh the layers in the output folder from new downloads.

    Only affected features are rebuilt; ``changes`` lists them. The other rows are copied without
    a shuffle. The base tables may be from before or after these downloads were merged.
    """
    zone = tables.zone(zone)
    return apply_update(prepare_update(documents, tables, catalog, zone), output, zone)


def prepare_update(
    documents: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    zone: int = DEFAULT_ZONE,
) -> refresh.LayerUpdate:
    """Rebuild the affected rows for :func:`refresh_layers` without reading the existing layers."""
    incoming = loading.ingest_documents(documents).elements
    return refresh.rebuild_affected_rows(
        merge_elements(tables, incoming, zone), catalog, incoming
    )


def apply_update(
    update: refresh.LayerUpdate, output: str, zone: int = DEFAULT_ZONE
) -> Release:
    """Apply the result of :func:`prepare_update` to the existing layers and publish them."""
    existing_layers = read_layers(update.affected.sparkSession, output, zone_srid(zone))
    update = update._replace(rebuilt=update.rebuilt.with_srid(zone_srid(zone)))
    reports = {"changes": refresh.compute_layer_changes(existing_layers, update)}
    return write_layers(output, refresh.patch(existing_layers, update), reports)


@tidying_up()
def export_layers(
    stored_layers: Layers, output: str, zone: int | None = None
) -> Release:
    """Write one table per layer for GIS tools, with sequential ids, WKB geometry and its SRID."""
    stored_layers = stored_layers.with_srid(zone and zone_srid(zone))
    exports = run_concurrently(
        stored_layers.points.sparkSession,
        *(
            functools.partial(layer_reports.export_layer, name, df)
            for name, df in stored_layers._asdict().items()
        ),
    )
    return publish(output, dict(zip(Layers._fields, exports)))


def export_nodes(tables: MapTables, output: str, zone: int | None = None) -> Release:
    """Write the stored nodes as WKB points for a spatial database."""
    return publish(
        output, {"nodes": layer_reports.export_nodes(tables.nodes, tables.zone(zone))}
    )
