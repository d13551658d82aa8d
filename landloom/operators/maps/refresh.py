"""Refresh layers incrementally by rebuilding only the elements affected by a load."""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from landloom.model import (
    ELEMENT_KEY,
    FEATURE_KEY,
    Layers,
    MapTables,
    select_element_ids,
)
from landloom.operators.maps.layers import build_layers, union_layers
from landloom.runtime import run_concurrently, materialize


class LayerUpdate(NamedTuple):
    """The ``affected`` elements and their ``rebuilt`` layer rows."""

    affected: DataFrame
    rebuilt: Layers


def find_affected_elements(merged: MapTables, changed: DataFrame) -> DataFrame:
    """Return changed elements, ways with changed nodes, and relations with those nodes or ways."""
    parent_ways = merged.way_nodes.join(
        select_element_ids(changed, "node", "node_id"), "node_id", "left_semi"
    )
    directly_affected = changed.select(ELEMENT_KEY).union(
        parent_ways.selectExpr("'way'", "way_id")
    )
    directly_affected = materialize(directly_affected.distinct(), "affected")
    parent_relations = merged.members.filter("osm_element != 'relation'").join(
        directly_affected, ELEMENT_KEY, "left_semi"
    )
    parent_relations = parent_relations.selectExpr(
        "'relation' AS osm_element", "rel_id AS osm_id"
    )
    return directly_affected.union(materialize(parent_relations.distinct(), "affected"))


def rebuild_affected_rows(
    merged: MapTables, catalog: DataFrame, changed: DataFrame
) -> LayerUpdate:
    """Rebuild layer rows for only the elements affected by ``changed``."""
    affected = find_affected_elements(merged, changed)
    affected_tags = merged.tags.join(affected, ELEMENT_KEY, "left_semi")
    layers = build_layers(merged._replace(tags=affected_tags), catalog)
    write_jobs = (functools.partial(materialize, layer, "rebuilt") for layer in layers)
    return LayerUpdate(
        affected, Layers(*run_concurrently(catalog.sparkSession, *write_jobs))
    )


def patch(before: Layers, update: LayerUpdate) -> Layers:
    """Replace the affected elements' rows in each layer with their rebuilt rows."""
    unaffected = (
        layer.join(update.affected, ELEMENT_KEY, "left_anti") for layer in before
    )
    return Layers(*map(DataFrame.unionByName, unaffected, update.rebuilt))


def compute_layer_changes(before: Layers, update: LayerUpdate) -> DataFrame:
    """Report old and new row counts, and the new length and area, per layer and affected feature."""
    old_rows = union_layers(before).join(update.affected, ELEMENT_KEY, "left_semi")
    return (
        union_layers(update.rebuilt)
        .selectExpr("layer", *FEATURE_KEY, "true AS is_after", "geo_len", "geo_area")
        .union(old_rows.selectExpr("layer", *FEATURE_KEY, "false", "NULL", "NULL"))
        .groupBy("layer", *FEATURE_KEY)
        .agg(
            expr(
                """CASE WHEN bool_and(is_after) THEN 'added'
                        WHEN bool_or(is_after) THEN 'rebuilt' ELSE 'removed' END AS change"""
            ),
            expr("count_if(NOT is_after) AS rows_before"),
            count_if("is_after").alias("rows_after"),
            F.sum("geo_len").alias("geo_len"),
            F.sum("geo_area").alias("geo_area"),
        )
    )
