"""Layer storage: Parquet partitioned by tag key, with fixed-precision decimals and an SRID."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions.geometry import z_order
from landloom.model import Layers
from landloom.sources.releases import Layout, Release, require_latest_release, publish
from landloom.sources.schemas import LAYER_TABLES, MEASURE

_TAG_KEY_LAYOUT = Layout(folders_by="tag_key")


def _cast_measures(df: DataFrame, data_type: str) -> DataFrame:
    measure_cols = [name for name in ("geo_len", "geo_area") if name in df.columns]
    return df.withColumns(
        {name: expr(f"try_cast({name} AS {data_type})") for name in measure_cols}
    )


def cluster_for_write(layers: Layers, partition_by: str = "tag_key") -> Layers:
    """Rebalance and sort each layer for writing.

    Large partitions are split across many files and small ones are coalesced. Rows are Z-ordered
    within each file, so the column statistics of their bounding boxes act as a spatial index.
    """
    return Layers._make(
        df.withColumn("z", z_order("min_x", "min_y"))
        .hint("rebalance", partition_by)
        .sortWithinPartitions(partition_by, "z")
        .drop("z")
        for df in layers
    )


def write_layers(
    folder: str,
    layers: Layers,
    reports: Mapping[str, DataFrame] | None = None,
    partition_by: str = "tag_key",
) -> Release:
    """Publish the three layers, replacing those in ``folder``. Each must have an ``srid`` column.

    ``far_points`` lists the points so far outside their zone that only ``geometry`` can hold them.
    """
    tables = {
        name: _cast_measures(df, MEASURE) for name, df in layers._asdict().items()
    }
    layouts = dict.fromkeys(tables, Layout(folders_by=partition_by))

    def find_far_points(release: Release) -> dict[str, DataFrame]:
        is_out_of_range = (
            "geometry IS NOT NULL AND (point_x IS NULL OR point_y IS NULL)"
        )
        return {
            "far_points": release.read("points", layout=_TAG_KEY_LAYOUT).filter(
                is_out_of_range
            )
        }

    return publish(
        folder, {**tables, **(reports or {})}, layouts, derived=find_far_points
    )


def read_layers(spark: SparkSession, folder: str, srid: int | None = None) -> Layers:
    """Read the latest layers in ``folder``. If ``srid`` is given, any other SRID is an error."""
    release = require_latest_release(spark, folder)
    layer_dfs = (
        release.read(name, schema, _TAG_KEY_LAYOUT)
        for name, schema in LAYER_TABLES.items()
    )
    return Layers(*(_cast_measures(df, "double") for df in layer_dfs)).with_srid(srid)
