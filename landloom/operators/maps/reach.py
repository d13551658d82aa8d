"""Compute public transport reachability from many origins, by number of rides.

A *network* is a connected component of routes that share stops. Origins are partitioned across
replicas of nearby networks, where a task runs a breadth-first search (BFS) from 64 origins at once,
using one bit for each. Tasks return only counts and distances, so origin-stop pairs are never
shuffled.

Networks too large for a single task fall back to iterative joins, with one iteration per ride.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from landloom.functions.geometry import z_order
from landloom.model import TILE_KEY, union_all
from landloom.operators.graphs import connected_components
from landloom.runtime import (
    compute_task_count,
    salt_join_inputs,
    join_lookup,
    materialize,
    materialize_with_metric,
)

# Maximum number of route-stop pairs in a network searched within a single task.
MAX_NETWORK_ROWS = 2_000_000

# Each network replica handles about this many origins, plus one per 64 network rows, so the
# replicated data grows only with the number of origins.
_SPOTS_PER_COPY = 1024
_ORIGINS_PER_TASK = 10_000

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_STOPS_PER_CHUNK = 2048

_REACH_SCHEMA = "x double, y double, rides int, n_stops long, farthest_m double"
_ORIGIN_KEY = ["x", "y"]
_STOP_DISTANCE_SQL = "hypot(stop_x - x, stop_y - y)"

# Fingerprint a set of routes by its size and 128 bits of hashes, without collecting it.
_ROUTE_SET_FINGERPRINT_SQL = """struct(
    count(*), sum(CAST(xxhash64(rel_id) AS decimal(20))), bit_xor(xxhash64(1, rel_id)))"""


def compute_reach_by_rides(
    probes: DataFrame, route_stops: DataFrame, radius: float
) -> DataFrame:
    """Return ``probe_id, rides, n_stops, farthest_m``, grouping stops by the minimum rides needed.

    ``route_stops`` holds each route's distinct stops as ``rel_id, node_id, x, y``. Stops within
    ``radius`` of a probe need zero rides. A probe with no such stops gets one row with a zero count.
    """
    probes = materialize(probes, "probes")
    route_stops = materialize(
        route_stops.selectExpr("rel_id", "node_id", "x stop_x", "y stop_y"), "served"
    )
    route_stops = materialize(_with_networks(route_stops), "networks")
    network_sizes = route_stops.groupBy("network").agg(expr("count(*) AS n_rows"))
    network_sizes, max_size = materialize_with_metric(
        network_sizes, "network-sizes", "nvl(max(n_rows), 0)"
    )

    origins = probes.select(_ORIGIN_KEY).distinct()
    fits_in_task = col("n_rows") <= MAX_NETWORK_ROWS
    reached = _search_in_tasks(
        origins, route_stops, network_sizes.where(fits_in_task), radius
    )
    if max_size > MAX_NETWORK_ROWS:
        oversized_networks = join_lookup(
            route_stops, network_sizes.where(~fits_in_task), "network", "left_semi"
        ).drop("network")
        reached = reached.union(
            _search_by_joins(origins, materialize(oversized_networks, "vast"), radius)
        )
    reach_by_origin = reached.groupBy(*_ORIGIN_KEY, "rides").agg(
        F.sum("n_stops").alias("n_stops"), F.max("farthest_m").alias("farthest_m")
    )
    return (
        probes.join(reach_by_origin, _ORIGIN_KEY, "left")
        .drop(*_ORIGIN_KEY)
        .fillna(0, ["rides", "n_stops"])
    )


def _with_networks(route_stops: DataFrame) -> DataFrame:
    """Add ``network``, the smallest route id in each route's connected component."""
    min_route_by_stop = route_stops.groupBy("node_id").agg(F.min("rel_id").alias("dst"))
    transfer_edges = join_lookup(route_stops, min_route_by_stop, "node_id").selectExpr(
        "rel_id AS src", "dst"
    )
    networks = connected_components(transfer_edges).toDF("rel_id", "network")
    labelled = join_lookup(route_stops, networks, "rel_id", "left")
    return labelled.withColumn("network", coalesce("network", "rel_id"))


def _search_in_tasks(
    origins: DataFrame, route_stops: DataFrame, network_sizes: DataFrame, radius: float
) -> DataFrame:
    """Compute reach per origin and ride count, separately for each network in ``network_sizes``."""
    tiles = (
        _with_containing_tile(route_stops, radius)
        .select("network", *TILE_KEY)
        .distinct()
    )
    candidates = (
        _with_nearest_tiles(origins, radius)
        .join(tiles, TILE_KEY)
        .select("network", *_ORIGIN_KEY)
    )
    candidates, n_candidates = materialize_with_metric(
        candidates.distinct(), "near-networks", "count(*)"
    )
    salt_count_sql = (
        f"ceil(count / ({_SPOTS_PER_COPY} + n_rows / {len(_BIT_MASKS)})) AS n_lanes"
    )
    salt_counts = (
        candidates.groupBy("network")
        .count()
        .join(network_sizes, "network")
        .selectExpr("network", salt_count_sql)
    )
    salted_inputs = salt_join_inputs(
        candidates.withColumn("z", z_order(*_ORIGIN_KEY)),
        route_stops,
        salt_counts,
        _ORIGIN_KEY,
    )

    def search_group(group_origins: pa.Table, network: pa.Table) -> pa.Table:
        blocks = _search_network(group_origins.sort_by("z"), network, radius)
        x, y, rides, n_stops, farthest = np.hstack([np.empty((5, 0)), *blocks])
        counts = {"rides": rides.astype(np.int32), "n_stops": n_stops.astype(np.int64)}
        farthest_m = pa.array(farthest, from_pandas=True)
        return pa.table({"x": x, "y": y, **counts, "farthest_m": farthest_m})

    # This stage is CPU-heavy on small inputs, so Spark must not coalesce its partitions by size.
    group_key = ["network", "lane"]
    n_tasks = compute_task_count(origins.sparkSession, n_candidates, _ORIGINS_PER_TASK)
    origin_groups, network_groups = (
        df.repartition(n_tasks, *group_key).groupBy(group_key) for df in salted_inputs
    )
    return origin_groups.cogroup(network_groups).applyInArrow(
        search_group, _REACH_SCHEMA
    )


def _search_network(
    origins: pa.Table, route_stops: pa.Table, radius: float
) -> Iterator[np.ndarray]:
    """Yield ``_REACH_SCHEMA`` column blocks by BFS. Each stop has a bitmask of origins reaching it."""
    route_idx = np.unique(route_stops["rel_id"], return_inverse=True)[1]
    _, first_row_idx, stop_idx = np.unique(
        route_stops["node_id"], return_index=True, return_inverse=True
    )
    propagate_to_routes = _make_bitmask_propagator(stop_idx, route_idx)
    propagate_to_stops = _make_bitmask_propagator(route_idx, stop_idx)
    stop_coords = np.stack(
        [
            route_stops[f"stop_{axis}"].to_numpy()[first_row_idx, None]
            for axis in _ORIGIN_KEY
        ]
    )

    for origin_chunk in _iter_chunks(
        np.stack([origins[axis].to_numpy() for axis in _ORIGIN_KEY]), len(_BIT_MASKS)
    ):
        origin_bits = _BIT_MASKS[: origin_chunk.shape[1]]
        origin_coords = origin_chunk[:, None]
        clipped_coords = stop_coords.clip(
            origin_coords.min(axis=2, keepdims=True),
            origin_coords.max(axis=2, keepdims=True),
        )
        candidate_stops = np.flatnonzero(
            abs(stop_coords - clipped_coords).max(axis=0) <= radius
        )
        frontier = np.zeros(len(first_row_idx), np.uint64)
        for indices in _iter_chunks(candidate_stops, _STOPS_PER_CHUNK):
            frontier[indices] = (
                np.hypot(*(stop_coords[:, indices] - origin_coords)) <= radius
            ) @ origin_bits
        visited, rides = frontier, 0
        while frontier.any():
            n_stops = np.zeros(len(origin_bits))
            max_sq_dist = np.full(len(origin_bits), np.nan)
            for indices in _iter_chunks(np.flatnonzero(frontier), _STOPS_PER_CHUNK):
                in_frontier = (frontier[indices, None] & origin_bits) != 0
                sq_dists = np.where(
                    in_frontier,
                    ((stop_coords[:, indices] - origin_coords) ** 2).sum(axis=0),
                    np.nan,
                )
                n_stops += in_frontier.sum(axis=0)
                max_sq_dist = np.fmax(max_sq_dist, np.fmax.reduce(sq_dists))
            yield np.vstack(
                [
                    origin_chunk,
                    np.full(len(origin_bits), rides),
                    n_stops,
                    max_sq_dist**0.5,
                ]
            )[:, n_stops > 0]
            frontier = propagate_to_stops(propagate_to_routes(frontier)) & ~visited
            visited, rides = visited | frontier, rides + 1


def _make_bitmask_propagator(
    source: np.ndarray, target: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that ORs source bitmasks into targets. Both need dense, zero-based indices."""
    order = np.argsort(target)
    sorted_sources = source[order]
    group_starts = np.flatnonzero(np.diff(target[order], prepend=-1))
    return lambda bitmasks: np.bitwise_or.reduceat(
        bitmasks[sorted_sources], group_starts
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        values[..., start : start + size] for start in range(0, values.shape[-1], size)
    )


def _search_by_joins(
    origins: DataFrame, route_stops: DataFrame, radius: float
) -> DataFrame:
    """Compute reach per origin and ride count using iterative joins, for networks of any size.

    Origins within walking distance of the same routes share one search. For each search and ride
    count, only the few boundary stops can be the farthest from any origin.
    """
    walkable_stops = materialize(
        _find_walkable_stops(origins, route_stops, radius), "walks"
    )
    walking_reach = walkable_stops.groupBy(_ORIGIN_KEY).agg(
        expr("count(*) AS n_walked"), F.max("metres").alias("far")
    )

    origin_routes = materialize(
        walkable_stops.join(route_stops, "node_id")[
            [*_ORIGIN_KEY, "rel_id"]
        ].distinct(),
        "boarded",
    )
    origins = origin_routes.groupBy(_ORIGIN_KEY).agg(
        expr(f"{_ROUTE_SET_FINGERPRINT_SQL} AS routes")
    )
    searches = origins.groupBy("routes").agg(F.min(struct(_ORIGIN_KEY)).alias("start"))
    searches = searches.withColumn("search", monotonically_increasing_id())
    searches = materialize(searches, "searches")
    initial_routes = origin_routes.join(
        searches.select("search", "start.*"), _ORIGIN_KEY
    )["search", "rel_id"]

    transit_reach = (
        origins.join(walking_reach, _ORIGIN_KEY)
        .join(searches, "routes")
        .join(
            _summarize_reached_stops(
                _find_reachable_routes(initial_routes, route_stops), route_stops
            ),
            "search",
        )
        .selectExpr(
            *_ORIGIN_KEY,
            "rides",
            # Subtract walkable stops: the initial routes serve them all, and none is the farthest.
            "n_stops - IF(rides = 1, n_walked, 0) AS n_stops",
            "array_max(transform(outline, at -> hypot(at.stop_x - x, at.stop_y - y))) farthest_m",
        )
        .where("n_stops > 0")
    )
    return transit_reach.union(
        walking_reach.selectExpr(*_ORIGIN_KEY, "0", "n_walked", "far")
    )


def _tile_size_sql(radius: float) -> str:
    """Return a size just over ``2 * radius``, so an origin's four nearest tiles cover its radius."""
    return f"{radius * 2.000001!r}d"


def _with_containing_tile(stops: DataFrame, radius: float) -> DataFrame:
    tile_exprs = (
        f"floor(stop_{axis} / {_tile_size_sql(radius)}) AS tile_{axis}"
        for axis in _ORIGIN_KEY
    )
    return stops.selectExpr("*", *tile_exprs)


def _with_nearest_tiles(origins: DataFrame, radius: float) -> DataFrame:
    min_tile_exprs = {
        axis: f"floor({axis} / {_tile_size_sql(radius)} - 0.5)" for axis in _ORIGIN_KEY
    }
    tile_exprs = (
        f"explode(array({min_tile}, {min_tile} + 1)) AS tile_{axis}"
        for axis, min_tile in min_tile_exprs.items()
    )
    return origins.selectExpr("*", *tile_exprs)


def _find_walkable_stops(
    origins: DataFrame, route_stops: DataFrame, radius: float
) -> DataFrame:
    """Find the stops within ``radius`` of each origin by joining on its four nearest tiles."""
    stops = _with_containing_tile(route_stops.drop("rel_id").distinct(), radius)
    candidates = _with_nearest_tiles(origins, radius).join(stops, TILE_KEY)
    return candidates.where(expr(_STOP_DISTANCE_SQL) <= radius).selectExpr(
        *_ORIGIN_KEY, "node_id", f"{_STOP_DISTANCE_SQL} metres"
    )


def _find_reachable_routes(
    initial_routes: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Find each search's reachable routes by BFS, with the minimum number of ``rides`` for each.

    Routes are joined through their stops, never pairwise. Transfers are bidirectional, so only the
    last two frontiers need to be checked for visited routes.
    """
    shared_stops = route_stops.groupBy("node_id").count().where("count > 1")
    transfers = join_lookup(
        route_stops["rel_id", "node_id"], shared_stops, "node_id", "left_semi"
    )
    transfers = materialize(transfers, "interchanges")
    frontiers = [materialize(initial_routes, "routes")]
    frontier_size = 1
    while frontier_size:
        stops = frontiers[-1].join(transfers, "rel_id")["search", "node_id"].distinct()
        candidates = stops.join(transfers, "node_id").selectExpr(
            "search", "rel_id", "true AS is_new"
        )
        visited = union_all(frontiers[-2:]).selectExpr("*", "false")
        routes = (
            candidates.union(visited)
            .groupBy("search", "rel_id")
            .agg(expr("bool_and(is_new) new"))
        )
        next_frontier, frontier_size = materialize_with_metric(
            routes.where("new").drop("new"), "routes", "count(*)"
        )
        frontiers.append(next_frontier)
    return union_all(
        frontier.withColumn("rides", lit(rides))
        for rides, frontier in enumerate(frontiers, 1)
    )


def _summarize_reached_stops(
    reachable_routes: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Count newly reached stops per search and ride count, and collect those on the boundary."""
    by_stop = reachable_routes.join(route_stops, "rel_id").groupBy(
        "search", "node_id", "stop_x", "stop_y"
    )
    by_position = by_stop.agg(F.min("rides").alias("rides")).groupBy(
        "search", "rides", "stop_x", "stop_y"
    )
    running_extrema = (
        f"{agg_func}(stop_y) OVER (PARTITION BY search, rides ORDER BY stop_x {direction})"
        for direction in ("ASC", "DESC")
        for agg_func in ("min", "max")
    )
    flagged = by_position.count().selectExpr(
        "*", f"stop_y IN ({', '.join(running_extrema)}) AS is_outermost"
    )
    return flagged.groupBy("search", "rides").agg(
        expr("sum(count) AS n_stops"),
        expr(
            "collect_list(struct(stop_x, stop_y)) FILTER (WHERE is_outermost) AS outline"
        ),
    )
