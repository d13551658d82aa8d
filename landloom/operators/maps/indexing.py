"""Build indexes of element parents and tagged elements' bounding boxes, so that extracts
do not have to recompute them from the full source each time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from landloom.functions.arrays import sorted_distinct
from landloom.model import BOUNDS_COLUMNS, ELEMENT_KEY, filter_by_kind
from landloom.operators.maps.elements import build_tag_rows
from landloom.runtime import materialize

PARENT_KEY = ["parent_element", "parent_id"]
PARENT_AS_ELEMENT = ["parent_element AS osm_element", "parent_id AS osm_id"]


def extract_node_positions(source: DataFrame) -> DataFrame:
    """Return longitude ``x`` and latitude ``y`` for each node with finite coordinates."""
    nodes = filter_by_kind(source, "node").filter("abs(lat) + abs(lon) < double('inf')")
    return nodes.selectExpr(*ELEMENT_KEY, "lon AS x", "lat AS y")


def build_parent_rows(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the child-parent pairs of the given ways and relations, deduplicated per parent."""
    node_exprs = ["'node' AS osm_element", "explode(array_distinct(refs)) AS osm_id"]
    members = inline(sorted_distinct("arrays_zip(members.kind, members.ref)")).alias(
        *ELEMENT_KEY
    )

    def build_parent_exprs(kind: str) -> list[str]:
        return [f"'{kind}' AS parent_element", "osm_id AS parent_id"]

    relation_rows = filter_by_kind(relations, "relation").select(
        members, *map(expr, build_parent_exprs("relation"))
    )
    return (
        filter_by_kind(ways, "way")
        .selectExpr(*node_exprs, *build_parent_exprs("way"))
        .union(relation_rows)
    )


def filter_by_parent_kind(parents: DataFrame, kind: str) -> DataFrame:
    """Filter :func:`build_parent_rows` output to node and way children with a parent of ``kind``."""
    return parents.filter(f"parent_element = '{kind}' AND osm_element != 'relation'")


def compute_element_bounds(elements: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute bounding boxes in degrees from each element's own, node or member positions.

    Elements with no positions are omitted. Child relations do not contribute to a relation's bounds.
    """

    def aggregate_parent_bounds(kind: str, children: DataFrame) -> DataFrame:
        child_bounds = (
            filter_by_parent_kind(parents, kind)
            .join(children, ELEMENT_KEY)
            .selectExpr(*PARENT_AS_ELEMENT, *BOUNDS_COLUMNS)
        )
        bounds_aggs = (expr(f"{name[:3]}({name}) AS {name}") for name in BOUNDS_COLUMNS)
        return child_bounds.groupBy(ELEMENT_KEY).agg(*bounds_aggs)

    bounds_exprs = (f"{name[-1]} AS {name}" for name in BOUNDS_COLUMNS)
    node_bounds = extract_node_positions(elements).selectExpr(
        *ELEMENT_KEY, *bounds_exprs
    )
    node_and_way_bounds = node_bounds.union(
        materialize(aggregate_parent_bounds("way", node_bounds), "way-bounds")
    )
    return node_and_way_bounds.union(
        aggregate_parent_bounds("relation", node_and_way_bounds)
    )


def build_tag_index(elements: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each element's distinct tags with its bounding box, omitting elements without one."""
    tagged = elements.filter("size(tags) > 0").join(
        compute_element_bounds(elements, parents), ELEMENT_KEY
    )
    return build_tag_rows(tagged, *BOUNDS_COLUMNS).select(
        *ELEMENT_KEY, "tag_key", "tag_value", *BOUNDS_COLUMNS
    )
