"""Estimate a listing's price from the k nearest earlier offers of a similar size.

Offers are bucketed by log2 of floor area, and each bucket is indexed by a bounding-box tree as in
``spatial.point_tree``. Each box also stores the timestamp and area of its k earliest offers, which
gives a query a lower bound on the number of comparables in that box. This bounds the search radius
at every level, even with few earlier offers or many offers at the same location.

The boxes are broadcast, so queries traverse the tree without leaving their partitions. They are
shuffled only to join the offers in the few candidate boxes that remain at the leaf level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landloom.functions.geometry import z_order
from landloom.operators.ranking import number_rows
from landloom.operators.spatial.point_tree import FANOUT
from landloom.operators.spatial.proximity import MIN_DISTANCE_SQL, MAX_DISTANCE_SQL
from landloom.runtime import (
    broadcast_if_small,
    compute_task_count,
    materialize,
    materialize_with_metric,
)

N_COMPARABLES = 10

# A task sorts about a hundred candidate boxes per query, and the sort should fit in memory.
_SEARCHES_PER_TASK = 5_000

# Each box stores the min and max of these columns.
_RANGE_COLUMNS = ("x", "y", "area", "name")


def _area_bucket_sql(area_sql: str) -> str:
    return f"int(floor(least(greatest(log2({area_sql}), -64), 64)))"


def comparable_prices(
    listings: DataFrame, k: int = N_COMPARABLES, fanout: int = FANOUT
) -> DataFrame:
    """Return each listing's ``k`` comparables, their enclosing radius and an estimated price.

    ``listings`` must have ``file_name, saved_at, price, x, y`` and a positive ``area``. Comparables
    have a price, were saved strictly earlier and have half to twice the area. They are ordered by
    distance, then name. The estimate is the listing's area times their median price per unit area.
    """
    listings, n_listings = materialize_with_metric(
        listings["file_name", "saved_at", "price", "area", "x", "y"],
        "listings",
        "count(*)",
    )
    n_partitions = compute_task_count(
        listings.sparkSession, n_listings, _SEARCHES_PER_TASK
    )
    offers = listings.filter("price > 0 AND saved_at IS NOT NULL")
    by_listing = _find_nearest_comparables(
        listings, _levels(offers, k, fanout), k, n_partitions
    ).groupBy("file_name")
    comparables = by_listing.agg(
        expr("sort_array(collect_list(near)).name AS comparables"),
        expr("max(near.distance) AS radius_m"),
        expr("sort_array(collect_list(rate)) AS rates"),
    )
    estimate_sql = (
        "area * ((rates[(size(rates) - 1) DIV 2] + rates[size(rates) DIV 2]) / 2)"
    )
    return listings.join(comparables, "file_name", "left").selectExpr(
        "file_name",
        "nvl(comparables, array()) AS comparables",
        "radius_m",
        f"{estimate_sql} AS estimated_price",
        f"IF(price > 0, try_divide(price, {estimate_sql}), NULL) AS price_ratio",
    )


def _levels(offers: DataFrame, k: int, fanout: int) -> list[DataFrame]:
    """Return the tree levels, top level first. The leaves are the offers with their ``rate``."""
    bucketed = offers.selectExpr(
        "*", "file_name AS name", f"{_area_bucket_sql('area')} AS size_class"
    )
    sort_keys = ["size_class", z_order("x", "y"), "x", "y", "name"]
    numbered, n_offers = number_rows(bucketed, sort_keys, "box_no")
    range_aggs = [(agg, column) for agg in ("min", "max") for column in _RANGE_COLUMNS]
    boxes = numbered.selectExpr(
        "size_class",
        "box_no - 1 AS box_no",
        *(f"{column} AS {agg}_{column}" for agg, column in range_aggs),
        "array(struct(saved_at, area)) AS earliest",
        "price / area AS rate",
    )
    levels = [boxes]
    while fanout ** len(levels) < n_offers:
        by_parent = levels[-1].groupBy(
            "size_class", expr(f"box_no DIV {fanout} AS box_no")
        )
        parent_boxes = by_parent.agg(
            *(
                expr(f"{agg}({agg}_{column}) AS {agg}_{column}")
                for agg, column in range_aggs
            ),
            expr(
                f"slice(sort_array(flatten(collect_list(earliest))), 1, {k}) AS earliest"
            ),
        )
        levels.append(materialize(parent_boxes, "boxes"))
    leaves, *upper_levels = (
        level.selectExpr("*", f"box_no DIV {fanout} AS parent") for level in levels
    )
    upper_levels = [
        broadcast_if_small(level, 2 * k * n_offers // fanout**height)
        for height, level in enumerate(upper_levels, 1)
    ]
    return [
        *reversed(upper_levels),
        leaves.hint("shuffle_hash" if upper_levels else "broadcast"),
    ]


def _find_nearest_comparables(
    listings: DataFrame, levels: list[DataFrame], k: int, n_partitions: int
) -> DataFrame:
    """Return each listing's ``k`` nearest comparables, with their distance and name in ``near``."""
    query_columns = ["file_name", "saved_at", "area", "x", "y"]
    buckets_sql = f"explode(sequence({_area_bucket_sql('area / 2')}, {_area_bucket_sql('area * 2')}))"
    initial_bound_sql = "named_struct('distance', double('nan'), 'name', '') AS bound"
    queries = listings.repartition(n_partitions, "file_name")
    candidates = queries.selectExpr(
        *query_columns, initial_bound_sql, f"{buckets_sql} AS size_class"
    )

    is_comparable_sql = (
        "offer.saved_at < saved_at AND offer.area BETWEEN area / 2 AND area * 2"
    )
    upper_bound_sql = (
        f"named_struct('distance', {MAX_DISTANCE_SQL}, 'name', max_name) AS far"
    )
    running_count_sql = "sum(n_sure) OVER (PARTITION BY file_name ORDER BY far)"
    updated_bound_sql = f"least(bound, min(IF(n_so_far >= {k}, far, NULL)) OVER (PARTITION BY file_name))"
    # The top level is small: one or two boxes per area bucket, plus fewer than `fanout` others.
    boxes = _prune_boxes(candidates.join(levels[0], "size_class"))
    for level in levels[1:]:
        candidates = (
            boxes.selectExpr(
                "*",
                upper_bound_sql,
                f"size(filter(earliest, offer -> {is_comparable_sql})) AS n_sure",
            )
            .withColumn("n_so_far", expr(running_count_sql))
            .withColumn("bound", expr(updated_bound_sql))
            .filter("near <= bound")
            .selectExpr(*query_columns, "bound", "size_class", "box_no AS parent")
        )
        boxes = _prune_boxes(candidates.join(level, ["size_class", "parent"]))
    offers = boxes.select("file_name", "near", "rate").repartition(
        n_partitions, "file_name"
    )
    ranked = offers.selectExpr(
        "*", "rank() OVER (PARTITION BY file_name ORDER BY near) AS place"
    )
    return ranked.filter(col("place") <= k).drop("place")


def _prune_boxes(boxes: DataFrame) -> DataFrame:
    """Keep the boxes that may contain a comparable within the query's bound.

    Adds ``near``, a lower bound on the distance and name of the offers in each box.
    """
    return (
        boxes.filter("earliest[0].saved_at < saved_at")
        .filter("min_area <= area * 2 AND max_area >= area / 2")
        .selectExpr(
            "*",
            f"named_struct('distance', {MIN_DISTANCE_SQL}, 'name', min_name) AS near",
        )
        .filter("near <= bound")
    )
