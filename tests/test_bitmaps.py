"""Test filtering and replacing rows of changed elements without shuffling the stored map tables."""

import pytest

from landloom import runtime
from landloom.model import ELEMENT_KINDS, MapTables
from tests.support import assert_same_rows, frame, collect_plan_metrics

IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**32, 2**63 - 1, None]
SELECTED_KEYS = [
    (kind, osm_id) for n, kind in enumerate(ELEMENT_KINDS) for osm_id in IDS[n::3]
]
ROWS = {
    "map_nodes": {("node", n): (n, 1, 2) for n in IDS},
    "map_way_nodes": {("way", n): (n, 1, 7) for n in IDS},
    "map_members": {("relation", n): (n, 7, "node", 1, "") for n in IDS},
    "map_tags": {
        (kind, n): (n, kind, "k", "v") for n in IDS for kind in (*ELEMENT_KINDS, None)
    },
}


@pytest.mark.parametrize("max_rows", [100, 0])
def test_filters_and_replaces_only_selected_elements(
    spark, configure, monkeypatch, max_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_rows)
    tables = MapTables(
        *(frame(spark, name, rows.values()) for name, rows in ROWS.items())
    )
    keys_df = frame(spark, "osm_element string, osm_id long", SELECTED_KEYS * 2)
    empty_tables = MapTables(*(table.limit(0) for table in tables))
    non_null_keys = {key for key in SELECTED_KEYS if None not in key}
    for actual, keep_matches in (tables.only(keys_df), True), (
        tables.replacing(keys_df, empty_tables),
        False,
    ):
        for table, rows in zip(actual, ROWS.values()):
            assert_same_rows(
                table,
                [
                    row
                    for key, row in rows.items()
                    if (key in non_null_keys) == keep_matches
                ],
            )
            assert not (
                max_rows
                and collect_plan_metrics(table, "Exchange", "shuffleRecordsWritten")
            )
