"""Map source layouts that support partition pruning by id, tag or bounding box.

Each table is written in full as Parquet, partitioned by ``shard``. The shard count is stored in the
release metadata, and readers attach it to the ``shard`` column's metadata for lookups to use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from landloom.functions.arrays import is_in_sql
from landloom.functions.geometry import z_order
from landloom.model import ELEMENT_KEY, TILE_KEY, Source, SourceIndex
from landloom.sources.paths import SharedPath
from landloom.sources.releases import Layout, Release, require_latest_release, publish
from landloom.sources.schemas import INPUT_TABLES
from landloom.sources.shards import compute_shard_count, shard_sql
from landloom.sources.tables import is_table, read_parquet

_SCHEMAS = {
    "elements": INPUT_TABLES["source_elements"],
    "parents": "osm_element string, osm_id bigint, parent_element string, parent_id bigint",
    "tags": """osm_element string, osm_id bigint, tag_key string, tag_value string,
        min_x double, min_y double, max_x double, max_y double""",
    "tiles": f"tile_x int, tile_y int, is_inside boolean, {INPUT_TABLES['source_elements']}",
}

_MIN_SHARDS = 16

# Tiles in the same one-degree grid cell share a shard.
_TILE_BITS = 2


def _tile_shard_sql(n_shards: int) -> str:
    grid_cell_sql = ", ".join(f"shiftright({name}, {_TILE_BITS})" for name in TILE_KEY)
    return f"int(pmod(xxhash64({grid_cell_sql}), {n_shards}))"


def _key_shard(key: Column, n_shards: int) -> Column:
    return pmod(xxhash64(key), lit(n_shards)).cast("int")


def _get_shard_count(df: DataFrame) -> int:
    return df.schema["shard"].metadata["n_shards"]


def _cluster_for_write(
    name: str, df: DataFrame, n_shards: int
) -> tuple[DataFrame, Layout]:
    """Sort rows by partition columns, then lookup keys, and return them with their layout.

    Range partitioning on the same columns splits a large shard into multiple files with
    non-overlapping key ranges.
    """
    if name == "tags":
        shard = _key_shard(col("tag_key"), n_shards)
        partition_cols = ("shard",)
        sort_cols = ["tag_key", z_order("min_x", "min_y"), "osm_id"]
    elif name == "tiles":
        shard = expr(_tile_shard_sql(n_shards))
        partition_cols = ("shard",)
        sort_cols = [*TILE_KEY, *ELEMENT_KEY]
    else:
        shard = expr(shard_sql("osm_id", n_shards))
        partition_cols = ("osm_element", "shard")
        sort_cols = ["osm_id", "parent_id"] if name == "parents" else ["osm_id"]
    partitioned = df.withColumn("shard", shard).repartitionByRange(
        *partition_cols, *sort_cols
    )
    return partitioned.sortWithinPartitions(*partition_cols, *sort_cols), Layout(
        folders_by=partition_cols
    )


def publish_source(output: str, tables: Mapping[str, DataFrame]) -> Release:
    """Write ``elements`` together with ``parents`` and ``tags``, or with ``tiles``."""
    n_shards = compute_shard_count(tables["elements"], fewest=_MIN_SHARDS)
    clustered_tables, layouts = {}, {}
    for name, df in tables.items():
        clustered_tables[name], layouts[name] = _cluster_for_write(name, df, n_shards)
    return publish(output, clustered_tables, layouts, notes={"shards": n_shards})


def _read_index_table(release: Release, name: str) -> DataFrame:
    df = release.read(name, f"{_SCHEMAS[name]}, shard int")
    return df.withMetadata("shard", {"n_shards": int(release.notes()["shards"])})


def read_source(spark: SparkSession, path: str) -> Source:
    """Read the map source from a Parquet table, an index folder or a tile folder."""
    if is_table(path):
        return read_parquet(spark, path, "source_elements")
    release = require_latest_release(spark, path)
    if not SharedPath(spark, release.table_path("parents")).exists():
        return _read_index_table(release, "elements")
    return SourceIndex(
        *(_read_index_table(release, name) for name in SourceIndex._fields)
    )


def read_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the elements of all tiles, plus elements not assigned to any tile."""
    return _read_index_table(require_latest_release(spark, folder), "tiles")


def tag_key_predicate(tags: DataFrame, key: str) -> Column:
    """Return a predicate that matches ``key`` in an index's ``tags`` and prunes to its shard."""
    return (col("shard") == _key_shard(lit(key), _get_shard_count(tags))) & (
        col("tag_key") == key
    )


def filter_by_tiles(tiles: DataFrame, x_range: range, y_range: range) -> DataFrame:
    """Return the source rows in a rectangle of tiles, scanning only the matching shards."""
    bounds_by_col = {
        name: f"{axis_range[0]}, {axis_range[-1]}"
        for name, axis_range in zip(TILE_KEY, (x_range, y_range))
    }
    tile_grid = tiles.sparkSession.range(1)
    for name, bounds in bounds_by_col.items():
        tile_grid = tile_grid.withColumn(name, expr(f"explode(sequence({bounds}))"))
    [shard_ids] = tile_grid.selectExpr(
        f"collect_set({_tile_shard_sql(_get_shard_count(tiles))})"
    ).first()
    tile_x, tile_y = col("tile_x"), col("tile_y")
    in_bounds = tile_x.between(x_range[0], x_range[-1]) & tile_y.between(
        y_range[0], y_range[-1]
    )
    return (
        tiles.filter(is_in_sql("shard", shard_ids))
        .filter(in_bounds)
        .drop(*TILE_KEY, "is_inside", "shard")
    )
