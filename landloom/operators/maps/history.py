"""Derive the changes in each download by diffing consecutive element states.

A *state* is a snapshot of an element's base-table rows in one file, combined by
``merging.union_base_tables`` and labelled with the file's timestamp and id. Each state also has a
marker row, since it may otherwise be empty. Data stored before the first file has a null timestamp
and id, so it sorts first. Lists are never collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.model import ELEMENT_KEY, MapTables, union_all
from landloom.operators.maps.elements import to_base_tables
from landloom.operators.maps.merging import union_base_tables, deduplicate_tables
from landloom.operators.ranking import with_next
from landloom.runtime import join_lookup

FILE_VERSION_COLUMNS = ["fetched_at", "file_id"]

_STATE_MARKER_SQL = "'states' AS base_table"
_IS_STATE_MARKER = "base_table = 'states'"

# Sort each element's versions in hourly buckets to spread hot keys across many tasks.
_EPOCH_HOUR_SQL = (
    f"nvl(timestampdiff(HOUR, timestamp_ntz'1970-01-01', fetched_at), {-(2**62)})"
)


def versions_to_states(versions: DataFrame, zone: int) -> DataFrame:
    """Convert element versions to states. Elements must be valid and unique within each file."""
    rows = union_base_tables(
        to_base_tables(versions, zone, *FILE_VERSION_COLUMNS), *FILE_VERSION_COLUMNS
    )
    return union_all(
        [
            rows,
            versions.selectExpr(*ELEMENT_KEY, *FILE_VERSION_COLUMNS, _STATE_MARKER_SQL),
        ]
    )


def get_initial_states(tables: MapTables, elements: DataFrame) -> DataFrame:
    """Build initial states from deduplicated stored rows, if any. ``elements`` must be distinct."""
    rows = union_base_tables(deduplicate_tables(tables.only(elements)))
    return union_all([rows, elements.selectExpr(*ELEMENT_KEY, _STATE_MARKER_SQL)])


def get_latest_files(states: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each element's latest state."""
    latest_file_id = expr("max(struct(fetched_at, file_id)).file_id AS file_id")
    return states.filter(_IS_STATE_MARKER).groupBy(ELEMENT_KEY).agg(latest_file_id)


def changes(states: DataFrame) -> DataFrame:
    """Return one row per state that differs from its predecessor, with additions and removals.

    Each input row is treated as new in its own state and as old in the element's next state.
    """
    markers = states.filter(_IS_STATE_MARKER).select(
        *ELEMENT_KEY, *FILE_VERSION_COLUMNS
    )
    successors = with_next(
        markers, ELEMENT_KEY, FILE_VERSION_COLUMNS, expr(_EPOCH_HOUR_SQL)
    ).filter("next IS NOT NULL")
    state_key_sql = "struct(file_id) AS state"
    data_rows = states.filter(f"NOT {_IS_STATE_MARKER}")
    data_columns = data_rows.drop(*FILE_VERSION_COLUMNS).columns
    old_rows = join_lookup(
        data_rows.selectExpr(*data_columns, state_key_sql),
        successors.selectExpr(*ELEMENT_KEY, state_key_sql, "next"),
        [*ELEMENT_KEY, "state"],
    )
    return (
        data_rows.filter("file_id IS NOT NULL")
        .selectExpr(*data_columns, *FILE_VERSION_COLUMNS, "true AS is_new")
        .union(old_rows.selectExpr(*data_columns, "next.*", "false"))
        .groupBy(*data_columns, *FILE_VERSION_COLUMNS)
        .agg(expr("bool_or(is_new) AS in_new"), expr("bool_or(NOT is_new) AS in_old"))
        .groupBy(*ELEMENT_KEY, *FILE_VERSION_COLUMNS)
        .agg(
            *(expr(f"max({axis}) FILTER (WHERE in_new) AS {axis}") for axis in "xy"),
            *(
                expr(f"max({axis}) FILTER (WHERE in_old) AS old_{axis}")
                for axis in "xy"
            ),
            expr("count_if(ref_id IS NOT NULL AND NOT in_old) AS refs_added"),
            expr("count_if(ref_id IS NOT NULL AND NOT in_new) AS refs_removed"),
            expr("count_if(base_table = 'tags' AND NOT in_old) AS tags_added"),
            expr("count_if(base_table = 'tags' AND NOT in_new) AS tags_removed"),
            expr("bool_or(in_new != in_old) AS differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def with_validity_intervals(change_rows: DataFrame) -> DataFrame:
    """Add validity intervals to :func:`changes`, from download time to the element's next change."""
    return with_next(
        change_rows, ELEMENT_KEY, FILE_VERSION_COLUMNS, expr(_EPOCH_HOUR_SQL)
    ).selectExpr(
        *ELEMENT_KEY,
        "file_id",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        *change_rows.drop(*ELEMENT_KEY, *FILE_VERSION_COLUMNS).columns,
    )
