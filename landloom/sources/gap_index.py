"""A reference-count index stored with a map, used to find its gaps without scanning it.

``reference_counts`` has one row per loaded or referenced element, and ``open_gaps`` is the subset
that is not loaded. Both are sharded by id like the base tables and are updated in the same release.
An update applies count deltas to the affected elements only, so an element referenced by a million
ways still costs a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from landloom.model import ELEMENT_KEY, MapTables
from landloom.operators.maps import gaps
from landloom.runtime import materialize
from landloom.sources.shards import (
    ShardedFolder,
    ShardedTable,
    materialize_with_affected_shards,
)

_GAP = "osm_element string, osm_id bigint, n_ways bigint, n_relations bigint"

OPEN_GAPS = ShardedTable("open_gaps", _GAP)
REFERENCE_COUNTS = ShardedTable("reference_counts", f"{_GAP}, is_loaded boolean")


def build_full_index(tables: MapTables) -> dict[ShardedTable, DataFrame]:
    """Build ``reference_counts`` and ``open_gaps`` for an entire map."""
    counts = materialize(gaps.reference_counts(tables), "reference-counts")
    return {REFERENCE_COUNTS: counts, OPEN_GAPS: gaps.not_loaded(counts)}


def build_index_update(
    folder: ShardedFolder, before: MapTables, after: MapTables
) -> tuple[ShardedFolder, dict[ShardedTable, DataFrame]]:
    """Build the incremental index update for replacing ``before`` with ``after``.

    Returns a view of the folder's affected shards and the rows to publish there. Each of
    ``before`` and ``after`` must contain either all rows of an element or none.
    """
    deltas, affected_shards = materialize_with_affected_shards(
        gaps.count_changes(before, after), "count-changes"
    )
    folder = folder.around(affected_shards, REFERENCE_COUNTS, OPEN_GAPS)
    counts = materialize(
        gaps.apply_count_changes(folder.read(REFERENCE_COUNTS), deltas), "counts"
    )
    updates = {REFERENCE_COUNTS: counts, OPEN_GAPS: gaps.not_loaded(counts)}
    return folder, {
        table: folder.read(table)
        .join(deltas, ELEMENT_KEY, "left_anti")
        .unionByName(update_df)
        for table, update_df in updates.items()
    }


def open_gaps(folder: ShardedFolder, tables: MapTables) -> DataFrame:
    """Read the gaps from the folder's index, or scan its ``tables`` if there is no index."""
    return (
        folder.read(OPEN_GAPS)
        if folder.holds(OPEN_GAPS)
        else gaps.missing_elements(tables)
    )
