"""Graph algorithms over edge tables with the bigint columns ``src`` and ``dst``.

Street networks have paths thousands of edges long, so a loop that advances one edge per Spark
job would not finish. Instead, each task processes a block of up to about ``block_edges`` edges,
and Spark merges the per-block results. All loops run until convergence.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from landloom.runtime import join_lookup, materialize, materialize_with_metric

BLOCK_EDGES = 1_000_000

# Minimum edges per block to justify a separate task. Labelling is far faster per edge.
_FEWEST_EDGES_TO_SEARCH = 5_000
_FEWEST_EDGES_TO_LABEL = 200_000

_MAX_UNION_PARTS = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    both_directions = "array(struct(src, dst), struct(dst AS src, src AS dst))"
    return edges.select(
        *edges.drop("src", "dst").columns, expr(f"inline({both_directions})")
    )


def _count_blocks(
    edges: DataFrame, n_edges: int, block_edges: int, min_edges: int
) -> int:
    """Return the block count for the size limit, raised to one per core given enough edges."""
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, math.ceil(n_edges / min_edges))
    return max(math.ceil(n_edges / block_edges), parallelism, 1)


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``vertex, component`` for each vertex with a neighbour.

    A component's id is its smallest vertex id. Each pass labels the components within every
    block. Labels assigned to the same vertex are linked, and those links form the much smaller
    graph of the next pass.
    """
    pass_results = []
    while True:
        edges, n_edges = materialize_with_metric(
            edges.select("src", "dst").filter("src != dst").distinct(),
            "links",
            "count(*)",
        )
        if not n_edges:
            break
        # Range partitioning on both endpoints co-locates nearby ids but splits high-degree vertices.
        n_blocks = _count_blocks(
            edges, 2 * n_edges, block_edges, _FEWEST_EDGES_TO_LABEL
        )
        partitioned = symmetrize_edges(edges).repartitionByRange(n_blocks, "src", "dst")
        blocks = partitioned if n_blocks > 1 else edges.coalesce(1)
        labels = materialize(
            blocks.mapInArrow(_label_block, "vertex long, label long"), "labels"
        )
        if n_blocks == 1:
            pass_results.append(labels.toDF("vertex", "component"))
            break
        min_labels = labels.groupBy("vertex").agg(F.min("label").alias("component"))
        pass_results.append(min_labels)
        edges = join_lookup(labels, min_labels, "vertex").selectExpr(
            "label src", "component dst"
        )

    components = (
        pass_results.pop() if pass_results else edges.toDF("vertex", "component")
    )
    for pass_result in reversed(pass_results):
        components = join_lookup(
            pass_result, components.toDF("component", "merged"), "component", "left"
        ).selectExpr("vertex", "coalesce(merged, component) AS component")
    return components


def _label_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    block = pa.Table.from_batches(batch_list)
    vertices, (src, dst) = _factorize_vertices(block["src"], block["dst"])
    root = np.arange(len(vertices))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"vertex": vertices, "label": vertices[root]})


def _factorize_vertices(
    *columns: pa.ChunkedArray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct vertices, and each column encoded as indices into them."""
    vertices, indices = np.unique(np.concatenate(columns), return_inverse=True)
    return vertices, np.split(
        indices, np.cumsum([len(column) for column in columns[:-1]])
    )


def shortest_distances(
    edges: DataFrame,
    origins: DataFrame,
    near: str = "src",
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return ``vertex, distance`` from the nearest origin along directed edges with a ``length``.

    Every vertex of ``edges`` is returned, with a null distance if it is unreachable. Edges are
    range-partitioned into blocks by the column ``near``. Blocks exchange distances at their shared
    boundary vertices, and only blocks with an improved boundary distance run again.
    """
    edges, n_edges = materialize_with_metric(edges, "edges", "count(*)")
    n_blocks = _count_blocks(edges, n_edges, block_edges, _FEWEST_EDGES_TO_SEARCH)
    partitioned = edges.repartitionByRange(n_blocks, near, "src", "dst").select(
        "src", "dst", "length"
    )
    blocks = materialize(
        partitioned.withColumn("block", spark_partition_id()), "blocks"
    )

    # Collects at most one id per block. Filtering on these ids skips the files of inactive blocks.
    active_ids_sql = "collect_set(IF(improved, owner, NULL))"
    boundary, active_ids = materialize_with_metric(
        _find_boundary_vertices(blocks, origins), "gates", active_ids_sql
    )
    while active_ids and n_blocks > 1:
        improvements = _search_blocks(
            blocks.filter(col("block").isin(active_ids)),
            boundary.filter(col("owner").isin(active_ids)),
            last_pass=False,
        )
        updated = boundary.join(
            improvements.toDF("vertex", "offer"), "vertex", "left"
        ).selectExpr(
            "owner",
            "vertex",
            "coalesce(offer, distance) AS distance",
            "offer IS NOT NULL improved",
        )
        boundary, active_ids = materialize_with_metric(updated, "gates", active_ids_sql)
    return _search_blocks(blocks, boundary, last_pass=True)


def _find_boundary_vertices(blocks: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each block's origins, at distance 0, and the vertices it shares with other blocks."""
    block_vertices = blocks.selectExpr(
        "block AS owner", "explode(array(src, dst)) AS vertex"
    )
    vertices = (
        block_vertices.unionByName(
            origins.selectExpr("vertex", "0d AS start"), allowMissingColumns=True
        )
        .groupBy("vertex")
        .agg(
            expr("min(start) AS distance"), expr("min(owner) < max(owner) AS is_shared")
        )
        .filter("is_shared OR distance IS NOT NULL")
    )
    boundary = join_lookup(block_vertices, vertices, "vertex")
    return boundary.selectExpr(
        "owner", "vertex", "distance", "distance <=> 0 AS improved"
    ).distinct()


def _search_blocks(
    blocks: DataFrame, boundary: DataFrame, last_pass: bool
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(boundary.groupBy("owner"))
    distances = cogrouped.applyInArrow(
        lambda block, block_boundary: _search_block(block, block_boundary, last_pass),
        "vertex long, distance double",
    )
    return distances.groupBy("vertex").agg(F.min("distance").alias("distance"))


def _search_block(block: pa.Table, boundary: pa.Table, last_pass: bool) -> pa.Table:
    """Run Dijkstra's algorithm within one block.

    Intermediate passes start from improved boundary vertices and return the boundary distances
    they improve. The last pass starts from all reached boundary vertices and returns every vertex.
    """
    block = block.sort_by("src")
    vertices, (src, dst, boundary_idx) = _factorize_vertices(
        block["src"], block["dst"], boundary["vertex"]
    )
    edge_offsets = np.searchsorted(src, np.arange(len(vertices) + 1)).tolist()
    targets = dst.tolist()
    lengths = block["length"].to_numpy().tolist()
    initial = np.full(len(vertices), math.inf)
    initial[boundary_idx] = boundary["distance"].fill_null(math.inf)
    distances = initial.tolist()
    sources = boundary_idx[
        np.isfinite(initial[boundary_idx])
        & (last_pass | boundary["improved"].to_numpy())
    ]
    queue = sorted((distances[vertex], vertex) for vertex in sources.tolist())
    while queue:
        distance, vertex = heapq.heappop(queue)
        if distance == distances[vertex]:
            for edge in range(edge_offsets[vertex], edge_offsets[vertex + 1]):
                target = targets[edge]
                new_distance = distance + lengths[edge]
                if new_distance < distances[target]:
                    distances[target] = new_distance
                    heapq.heappush(queue, (new_distance, target))
    distances = np.array(distances)
    result = pa.table(
        {"vertex": vertices, "distance": pa.array(distances, mask=np.isinf(distances))}
    )
    return (
        result
        if last_pass
        else result.take(boundary_idx[distances[boundary_idx] < initial[boundary_idx]])
    )


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, depth`` for all pairs connected by one or more directed edges.

    ``depth`` is the minimum hop count. Each pass extends the frontier (the deepest pairs so far)
    by every known path, which doubles the depth. While the frontier has more rows than there are
    edges, it advances by only one edge to keep the join small.
    """
    direct_paths, n_edges = materialize_with_metric(
        edges.selectExpr("src", "dst", "1 AS depth").distinct(), "steps", "count(*)"
    )
    parts = [direct_paths]
    frontier = direct_paths
    n_frontier = n_edges
    depth = 1
    while n_frontier:
        known_paths = functools.reduce(DataFrame.union, parts)
        if len(parts) > _MAX_UNION_PARTS:
            known_paths = materialize(known_paths, "paths")
            parts = [known_paths]
        extensions, depth = (
            (known_paths, 2 * depth)
            if n_frontier <= n_edges
            else (direct_paths, depth + 1)
        )
        new_paths = (
            frontier.toDF("src", "via", "so_far")
            .join(extensions.toDF("via", "dst", "further"), "via")
            .groupBy("src", "dst")
            .agg(expr("min(so_far + further) AS depth"))
            .join(known_paths, ["src", "dst"], "left_anti")
        )
        new_paths, n_frontier = materialize_with_metric(
            new_paths, "paths", f"count_if(depth = {depth})"
        )
        frontier = new_paths.filter(f"depth = {depth}")
        parts.append(new_paths)
    return functools.reduce(DataFrame.union, parts)
