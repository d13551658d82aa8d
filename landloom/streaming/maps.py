"""Streaming jobs over map downloads.

A fifth table, sharded by id like the base tables, tracks the current version of each element. A
batch reads and rewrites only the shards containing its elements, so its cost does not grow with
the map. ``sources.tables.read_map`` returns the current tables at any time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landloom.model import ELEMENT_KEY, MapTables
from landloom.operators.maps.elements import to_base_tables
from landloom.operators.maps.versions import VERSION_COLUMNS, filter_newer_versions
from landloom.plans.history import extend_history, initialize_map
from landloom.plans.loading import ingest_documents
from landloom.runtime import tidying_up
from landloom.sources.gap_index import OPEN_GAPS, build_full_index
from landloom.sources.map_xml import raw_files_of_batch
from landloom.sources.schemas import VERSIONS
from landloom.sources.shards import (
    ShardedFolder,
    ShardedTable,
    materialize_with_affected_shards,
)
from landloom.sources.stored_map import (
    BASE_TABLES,
    MapUpdate,
    read_base_tables,
    contains_map,
    open_map,
)
from landloom.streaming.running import (
    batch_label,
    checkpoint_path,
    write_release_per_batch,
    start,
)

_VERSIONS_TABLE = ShardedTable("versions", VERSIONS)


class IngestedMap(NamedTuple):
    """Base table rows and the source version of each of their elements."""

    tables: MapTables
    versions: DataFrame

    def over(self, existing_tables: MapTables) -> MapTables:
        """Return ``existing_tables`` with these elements upserted."""
        return existing_tables.replacing(self.versions, self.tables)


def read_ingested(spark: SparkSession, output: str) -> IngestedMap | None:
    """Read all data ingested into ``output``, or return ``None`` before the first batch."""
    folder = open_map(spark, output)
    return (
        IngestedMap(read_base_tables(folder), folder.read(_VERSIONS_TABLE))
        if contains_map(folder)
        else None
    )


class _IngestBatch:
    """A micro-batch of downloads, with the ``patch`` to upsert into previously ingested data."""

    def __init__(
        self, documents: DataFrame, batch_id: int, output: str, zone: int
    ) -> None:
        spark = documents.sparkSession
        self._label = batch_label(batch_id)
        folder = open_map(spark, output)
        batch_files = raw_files_of_batch(spark, checkpoint_path(output), batch_id)
        elements, affected_shards, self._quarantine = ingest_documents(
            documents, listed=batch_files
        )
        if folder.holds(_VERSIONS_TABLE):
            current_versions = folder.around(affected_shards).read(_VERSIONS_TABLE)
            elements, affected_shards = materialize_with_affected_shards(
                filter_newer_versions(elements, current_versions), "newer"
            )
        self._update = MapUpdate.in_place(folder.around(affected_shards), zone)
        self._touched = affected_shards
        self.patch = IngestedMap(
            to_base_tables(elements, zone),
            elements.select(*ELEMENT_KEY, *VERSION_COLUMNS),
        )

    def replaced_rows(self, initial_folder: ShardedFolder) -> MapTables:
        """Return the rows the patch replaces, from earlier batches or else ``initial_folder``."""
        ingested = IngestedMap(
            self._update.stored, self._update.folder.read(_VERSIONS_TABLE)
        )
        return ingested.over(
            read_base_tables(initial_folder.around(self._touched))
        ).only(self.patch.versions)

    def publish(self, net_change: tuple[MapTables, MapTables] | None = None) -> None:
        update = self._update
        applied_versions = self.patch.versions
        unchanged_versions = update.folder.read(_VERSIONS_TABLE).join(
            applied_versions, ELEMENT_KEY, "left_anti"
        )
        reports = {"applied": applied_versions, "quarantine": self._quarantine}
        versions = {_VERSIONS_TABLE: unchanged_versions.unionByName(applied_versions)}
        update.publish(
            self.patch.over(update.stored), reports, self._label, versions, net_change
        )


def _resolve_zone(spark: SparkSession, output: str, zone: int | None) -> int:
    return MapUpdate.in_place(open_map(spark, output), zone).zone


def ingest_map(
    document_stream: DataFrame,
    output: str,
    zone: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming downloads into the base tables. Late files never overwrite newer versions.

    Each batch's release records the upserted versions in its ``applied`` table.
    """
    zone = _resolve_zone(document_stream.sparkSession, output, zone)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _IngestBatch(batch_df, batch_id, output, zone).publish()

    return start(
        write_release_per_batch(document_stream, output, process_batch),
        output,
        interval,
    )


def follow_changes(
    document_stream: DataFrame,
    output: str,
    tables: MapTables | None = None,
    zone: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a map and its dated history up to date as downloads arrive, like record-changes."""
    initialize_map(document_stream.sparkSession, output, tables, zone)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_files = raw_files_of_batch(
            batch_df.sparkSession, checkpoint_path(output), batch_id
        )
        extend_history(batch_df, output, zone, batch_label(batch_id), batch_files)

    return start(
        write_release_per_batch(document_stream, output, process_batch),
        output,
        interval,
    )


def track_gaps(
    document_stream: DataFrame,
    tables: MapTables,
    output: str,
    zone: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a stored map's gap index as downloads arrive.

    The first run copies the map's nodes, way nodes and relation members into shards and computes
    reference counts. Each batch then reads only the shards containing its elements and adjusts the
    counts for added and removed references. Restarts do not reread ``tables``.
    """
    spark = document_stream.sparkSession
    initial = f"{output}/initial"
    zone = _resolve_zone(spark, output, tables.zone(zone))
    if not open_map(spark, output).holds(OPEN_GAPS):
        _initialize_gap_tracking(tables, initial, output)
    initial_folder = open_map(spark, initial)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = _IngestBatch(batch_df, batch_id, output, zone)
        batch.publish(
            net_change=(batch.replaced_rows(initial_folder), batch.patch.tables)
        )

    return start(
        write_release_per_batch(document_stream, output, process_batch),
        output,
        interval,
    )


@tidying_up()
def _initialize_gap_tracking(tables: MapTables, initial: str, output: str) -> None:
    """Snapshot the stored map and its gaps to ``initial`` and build the gap index in ``output``."""
    spark = tables.nodes.sparkSession
    index = build_full_index(tables)
    without_tags = dict(
        zip(BASE_TABLES, (tables.nodes, tables.way_nodes, tables.members))
    )
    ShardedFolder(spark, initial).publish(
        {**without_tags, OPEN_GAPS: index[OPEN_GAPS]}, {}, {}
    )
    if ingested := read_ingested(spark, output):
        index = build_full_index(ingested.over(tables))
    folder = open_map(spark, output)
    folder.publish(index, {}, folder.notes)


def read_gaps(spark: SparkSession, output: str) -> DataFrame:
    """Read the open gaps from :func:`track_gaps`; ``is_new`` flags those not in the initial map."""
    folder = open_map(spark, output)
    if not folder.holds(OPEN_GAPS):
        raise FileNotFoundError(f"no gaps are tracked in {output}")
    initial_gaps = (
        open_map(spark, f"{output}/initial")
        .read(OPEN_GAPS)
        .selectExpr(*ELEMENT_KEY, "false is_new")
    )
    return (
        folder.read(OPEN_GAPS)
        .join(initial_gaps, ELEMENT_KEY, "left")
        .fillna(True, ["is_new"])
    )
