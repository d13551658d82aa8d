"""Jobs that maintain a stored map and a timestamped history of each download's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import ELEMENT_KEY, MapTables, union_all
from landloom.operators.maps import history
from landloom.operators.maps.merging import merge_elements
from landloom.plans.loading import copy_map, ingest_documents
from landloom.runtime import materialize, tidying_up
from landloom.sources.releases import Release
from landloom.sources.schemas import HISTORY, STATES
from landloom.sources.shards import ShardedTable, materialize_with_affected_shards
from landloom.sources.stored_map import (
    MapUpdate,
    open_existing_map,
    contains_map,
    open_map,
)

_STATES = ShardedTable("states", STATES)
_HISTORY = ShardedTable("history", HISTORY)


def record_changes(
    documents: DataFrame,
    output: str,
    tables: MapTables | None = None,
    zone: int | None = None,
) -> Release:
    """Merge downloads into the map in the output folder and record the changes in its history.

    If no map exists, it starts as a copy of ``tables`` if given, or empty otherwise. Downloads may
    be duplicated or out of order: late-arriving data is inserted into the history chronologically
    and only updates elements that have no newer version. Only the shards of the downloaded elements
    are read and rewritten. The map and its history are published in a single release.
    """
    initialize_map(documents.sparkSession, output, tables, zone)
    return extend_history(documents, output, zone)


def initialize_map(
    spark: SparkSession, output: str, tables: MapTables | None, zone: int | None
) -> None:
    """Validate the zone if the output folder has a map; otherwise copy any ``tables`` into it."""
    folder = open_map(spark, output)
    if contains_map(folder):
        MapUpdate.in_place(folder, zone)
    elif tables:
        copy_map(tables, output, zone)


@tidying_up()
def extend_history(
    documents: DataFrame,
    output: str,
    zone: int | None,
    label: str = "",
    listed: DataFrame | None = None,
) -> Release:
    """Apply one batch for :func:`record_changes`; see ``loading.ingest_documents`` for ``listed``."""
    update = MapUpdate.in_place(open_map(documents.sparkSession, output), zone)
    incoming, affected_shards, quarantine = ingest_documents(
        documents, listed=listed, per_file=True
    )
    update = update.around(affected_shards)

    incoming_keys = materialize(incoming.select(ELEMENT_KEY).distinct(), "elements")
    old_states = update.folder.read(_STATES)
    old_history = update.folder.read(_HISTORY)
    tracked_states = materialize(
        old_states.join(incoming_keys, ELEMENT_KEY, "left_semi"), "known"
    )
    untracked_keys = materialize(
        incoming_keys.join(tracked_states, ELEMENT_KEY, "left_anti"), "unknown"
    )
    state_dfs = [
        tracked_states.join(incoming, [*ELEMENT_KEY, "file_id"], "left_anti"),
        history.get_initial_states(update.stored, untracked_keys),
        history.versions_to_states(incoming, update.zone),
    ]
    states = materialize(union_all(state_dfs), "states")
    history_entries = history.with_validity_intervals(
        materialize(history.changes(states), "changes")
    )

    latest = incoming.join(
        history.get_latest_files(states), [*ELEMENT_KEY, "file_id"], "left_semi"
    )
    merged = merge_elements(update.stored, materialize(latest, "latest"), update.zone)
    history_tables = {
        table: old.join(incoming_keys, ELEMENT_KEY, "left_anti").unionByName(new)
        for table, old, new in (
            (_STATES, old_states, states),
            (_HISTORY, old_history, history_entries),
        )
    }
    return update.publish(merged, {"quarantine": quarantine}, label, history_tables)


def read_history(
    spark: SparkSession, folder: str, elements: DataFrame | None = None
) -> DataFrame:
    """Read the history written by :func:`record_changes`, optionally only for ``elements``."""
    stored_map = open_existing_map(spark, folder)
    if elements is None:
        return stored_map.read(_HISTORY)
    elements, affected_shards = materialize_with_affected_shards(
        elements.select(ELEMENT_KEY), "elements"
    )
    return (
        stored_map.around(affected_shards)
        .read(_HISTORY)
        .join(elements, ELEMENT_KEY, "left_semi")
    )
