"""Storage and incremental updates for the four base tables in an output folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landloom.model import MapTables, resolve_zone
from landloom.sources.gap_index import OPEN_GAPS, build_index_update
from landloom.sources.releases import Release
from landloom.sources.schemas import INPUT_TABLES
from landloom.sources.shards import ShardedFolder, ShardedTable, AffectedShards

BASE_TABLES = (
    ShardedTable("map_nodes", INPUT_TABLES["map_nodes"], "node_id", ("node",)),
    ShardedTable("map_way_nodes", INPUT_TABLES["map_way_nodes"], "way_id", ("way",)),
    ShardedTable("map_members", INPUT_TABLES["map_members"], "rel_id", ("relation",)),
    ShardedTable("map_tags", INPUT_TABLES["map_tags"]),
)

# Marks a map as free of duplicate rows, so later merges can skip a full deduplication pass.
NO_DUPLICATES_METADATA = {"repeats": "none"}


def open_map(spark: SparkSession, folder: str) -> ShardedFolder:
    """Open a map folder, whether or not it contains a map yet."""
    return ShardedFolder.open(spark, folder, BASE_TABLES)


def contains_map(folder: ShardedFolder) -> bool:
    return all(map(folder.holds, BASE_TABLES))


def read_base_tables(folder: ShardedFolder) -> MapTables:
    """Read the selected shards of the base tables and attach the folder's metadata."""
    return MapTables(*map(folder.read, BASE_TABLES)).with_notes(folder.notes)


def open_existing_map(spark: SparkSession, folder: str) -> ShardedFolder:
    """Like :func:`open_map`, but raise ``FileNotFoundError`` if any base table is missing."""
    map_folder = open_map(spark, folder)
    if not contains_map(map_folder):
        raise FileNotFoundError(f"{folder} does not hold the four base tables")
    return map_folder


def publish_map(
    output: str,
    tables: MapTables,
    reports: Mapping[str, DataFrame],
    notes: Mapping[str, object],
    sized_like: MapTables | None = None,
) -> Release:
    """Publish a full map, replacing the output folder's existing tables.

    Large tables are computed twice, once to count rows and once to write. To avoid this, pass
    stored tables of similar size as ``sized_like``, which are counted instead.
    """
    folder = ShardedFolder(tables.nodes.sparkSession, output)
    if sized_like:
        folder = folder.sized_for(dict(zip(BASE_TABLES, sized_like)))
    return folder.publish(dict(zip(BASE_TABLES, tables)), reports, notes)


@dataclass(frozen=True)
class MapUpdate:
    """A pending update to a stored map, to be published to an output folder.

    If the map is already in that folder, only the shards selected with :meth:`around` are read and
    rewritten. A map stored elsewhere is copied in full with the update applied.
    """

    folder: ShardedFolder
    notes: Mapping[str, object]
    _elsewhere: MapTables | None = None

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        tables: MapTables | None,
        output: str,
        zone: int | None,
    ) -> MapUpdate:
        """Prepare to update ``tables`` in ``zone``, defaulting to the tables in ``output``."""
        if tables is None:
            return cls.in_place(open_existing_map(spark, output), zone)
        folder = open_map(spark, output)
        if contains_map(folder) and all(
            map(DataFrame.sameSemantics, tables, read_base_tables(folder))
        ):
            return cls.in_place(folder, zone)
        notes = {**tables.notes, "zone": tables.zone(zone)}
        return cls(ShardedFolder(spark, output), notes, tables)

    @classmethod
    def in_place(cls, folder: ShardedFolder, zone: int | None) -> MapUpdate:
        """Prepare to update the map in ``folder``, starting from an empty map if none exists."""
        notes = folder.notes if contains_map(folder) else NO_DUPLICATES_METADATA
        return cls(folder, {**notes, "zone": resolve_zone(notes, zone)})

    @property
    def zone(self) -> int:
        return self.notes["zone"]

    @property
    def may_have_repeats(self) -> bool:
        return not NO_DUPLICATES_METADATA.items() <= self.notes.items()

    @cached_property
    def stored(self) -> MapTables:
        """The rows that :meth:`publish` will replace."""
        return self._elsewhere or read_base_tables(self.folder)

    def around(self, affected_shards: AffectedShards) -> MapUpdate:
        return replace(self, folder=self.folder.around(affected_shards))

    def noting(self, notes: Mapping[str, object]) -> MapUpdate:
        return replace(self, notes={**self.notes, **notes})

    def publish(
        self,
        tables: MapTables,
        reports: Mapping[str, DataFrame],
        label: str = "",
        further: Mapping[ShardedTable, DataFrame] | None = None,
        net_change: tuple[MapTables, MapTables] | None = None,
    ) -> Release:
        """Replace :attr:`stored` with ``tables``, skipping unchanged tables already in the folder.

        If the folder has a gap index, it is updated to match. When the index covers a larger map
        than the folder contains, ``net_change`` supplies the (old, new) rows to update it from.
        """
        changed_tables = {
            table: new_df
            for table, new_df, old_df in zip(BASE_TABLES, tables, self.stored)
            if new_df is not old_df or not self.folder.holds(table)
        }
        folder, index_updates = self.folder, {}
        if changed_tables and folder.holds(OPEN_GAPS):
            folder, index_updates = build_index_update(
                folder, *(net_change or (self.stored, tables))
            )
        return folder.publish(
            {**changed_tables, **index_updates, **(further or {})},
            reports,
            self.notes,
            label,
        )
