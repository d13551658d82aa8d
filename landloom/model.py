"""Shared constants and table containers passed between the map jobs."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landloom.bitmaps import IdBitmap
from landloom.functions.utm import zone_srid

ELEMENT_KINDS = ("node", "way", "relation")

# IDs are only unique within an element kind, so the key needs both columns.
ELEMENT_KEY = ["osm_element", "osm_id"]

# A feature is one catalogued tag of an element.
FEATURE_KEY = [*ELEMENT_KEY, "tag_key", "tag_value"]

BOUNDS_COLUMNS = ["min_x", "min_y", "max_x", "max_y"]

TILE_KEY = ["tile_x", "tile_y"]

DEFAULT_ZONE = 33


def resolve_zone(metadata: Mapping[str, str], expected: int | None = None) -> int:
    """Return the UTM zone from map metadata, falling back to ``expected``, then ``DEFAULT_ZONE``.

    Raises ``ValueError`` if ``expected`` is given and differs from the recorded zone.
    """
    zone = int(metadata.get("zone", expected or DEFAULT_ZONE))
    if expected not in (None, zone):
        raise ValueError(f"the map is in zone {zone}, not in zone {expected}")
    return zone


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows whose ``osm_element`` is ``kind``."""
    return df.filter(f"osm_element = '{kind}'")


def select_element_ids(elements: DataFrame, kind: str, name: str) -> DataFrame:
    """Select the IDs of one element kind, aliased as ``name``."""
    return filter_by_kind(elements, kind).selectExpr(f"osm_id AS {name}")


def build_element_bitmap(elements: DataFrame) -> IdBitmap:
    """Build a bitmap of the element keys in ``elements``."""
    return IdBitmap(elements, *ELEMENT_KEY, ELEMENT_KINDS)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )


def union_with_table_name(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``column`` with each row's source table name."""
    return union_all(
        df.selectExpr(f"'{name}' AS {column}", "*") for name, df in tables.items()
    )


class MapTables(NamedTuple):
    """The four base tables of a loaded map; see ``sources.schemas`` for their schemas."""

    nodes: DataFrame
    way_nodes: DataFrame
    members: DataFrame
    tags: DataFrame

    @property
    def notes(self) -> dict[str, str]:
        """Metadata of a stored map: its ``zone`` and whether it has ``repeats``."""
        return self.nodes.schema["node_id"].metadata

    def with_notes(self, metadata: Mapping[str, str]) -> MapTables:
        return self._replace(nodes=self.nodes.withMetadata("node_id", dict(metadata)))

    def zone(self, expected: int | None = None) -> int:
        return resolve_zone(self.notes, expected)

    def only(self, elements: DataFrame) -> MapTables:
        """Filter each table to the rows that belong to ``elements``."""
        return self._join_owners(elements, "left_semi")

    def replacing(self, elements: DataFrame, new_rows: MapTables) -> MapTables:
        """Return the tables with all rows of ``elements`` replaced by ``new_rows``."""
        unchanged_tables = self._join_owners(elements, "left_anti")
        return MapTables(*map(DataFrame.unionByName, unchanged_tables, new_rows))

    def _join_owners(self, elements: DataFrame, how: str) -> MapTables:
        bitmap = build_element_bitmap(elements)
        return MapTables(
            bitmap.filter(self.nodes, "node", "node_id", how),
            bitmap.filter(self.way_nodes, "way", "way_id", how),
            bitmap.filter(self.members, "relation", "rel_id", how),
            bitmap.filter(self.tags, col("osm_element"), "osm_id", how),
        )


class SourceIndex(NamedTuple):
    """The map source plus two index tables that let extracts avoid a full scan.

    See ``sources.source_index``.
    """

    elements: DataFrame
    parents: DataFrame
    tags: DataFrame


# Input to extracts and backfills: a table of source elements, or its index.
Source = DataFrame | SourceIndex


def source_elements(source: Source) -> DataFrame:
    return source.elements if isinstance(source, SourceIndex) else source


class Layers(NamedTuple):
    """Features with their geometry, bounding box and measurements, split by geometry type."""

    points: DataFrame
    lines: DataFrame
    polygons: DataFrame

    def with_srid(self, srid: int | None = None) -> Layers:
        """Add a missing ``srid`` column. Stored layers have one, which must match any given SRID."""
        if "srid" not in self.points.columns:
            srid_col = lit(srid or zone_srid(DEFAULT_ZONE))
            return Layers(*(layer.withColumn("srid", srid_col) for layer in self))
        if srid is not None:
            mismatches = union_all(layer.select("srid") for layer in self).filter(
                col("srid") != srid
            )
            if actual_srid := mismatches.agg(F.min("srid")).first()[0]:
                raise ValueError(
                    f"the layers have rows in reference system {actual_srid}, not {srid}"
                )
        return self


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box, including its edges, in degrees or metres."""

    left: float
    bottom: float
    right: float
    top: float

    @classmethod
    def parse(cls, text: str) -> Box:
        """Parse ``left,bottom,right,top``."""
        return cls(*map(float, text.split(",")))

    def __post_init__(self) -> None:
        if not (self.left <= self.right and self.bottom <= self.top):
            raise ValueError(f"{self} is inside out")


@dataclass(frozen=True)
class TagFilter:
    """Matches elements tagged with ``key``, and with exactly ``value`` if one is given."""

    key: str
    value: str | None = None

    @classmethod
    def parse(cls, text: str) -> TagFilter:
        """Parse ``key`` or ``key=value``."""
        key, separator, value = text.partition("=")
        return cls(key, value if separator else None)

    def __str__(self) -> str:
        return self.key if self.value is None else f"{self.key}={self.value}"
