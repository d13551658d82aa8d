"""Tables sharded by id range, so lookups read and updates rewrite only a few partitions.

Ids are grouped into ranges of 4,096 to co-locate the elements of one edit. Each range is hashed to
a *shard*, a Spark ``shard=N`` partition directory, which avoids skew when ids are clustered.

An update writes only the affected shards to its release, along with a small manifest recording
which release holds the current version of each table's shards. A table is fully resharded once it
needs four times as many shards, which amortizes the rewrite over the rows added in the meantime.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.model import ELEMENT_KINDS
from landloom.runtime import materialize_with_metric, estimate_scan_bytes
from landloom.sources.paths import SharedPath
from landloom.sources.releases import Layout, Release, publish, find_latest_release

# Session config key for the target number of rows per shard, and its default.
SHARD_ROWS_SETTING = "spark.landloom.shardRows"
_SHARD_ROWS = 2_000_000

# Skip the row count when the input is too small to fill a shard at this many bytes per row.
_MIN_BYTES_PER_ROW = 4

RANGE_BITS = 12
MAX_SHARDS = 1 << 16

_RESHARD_GROWTH_FACTOR = 4
_SHARD_MANIFEST = "_shards.json"

# Affected shard ids per element kind, computed for MAX_SHARDS. Shard counts are powers of two, so
# taking these ids modulo a table's shard count gives the affected shards of that table.
AffectedShards = Mapping[str, Collection[int]]


def shard_sql(id_column: str, n_shards: int = MAX_SHARDS) -> str:
    """Return the SQL expression that maps an id to its shard."""
    return f"int(pmod(xxhash64(shiftright({id_column}, {RANGE_BITS})), {n_shards}))"


def compute_shard_count(
    df: DataFrame, n_rows: int | None = None, fewest: int = 1
) -> int:
    """Return the shard count for a table. Pass ``n_rows`` to avoid counting ``df``."""
    rows_per_shard = int(df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(_SHARD_ROWS)))
    if n_rows is None:
        is_small = (
            estimate_scan_bytes(df) <= fewest * rows_per_shard * _MIN_BYTES_PER_ROW
        )
        n_rows = 0 if is_small else df.count()
    return min(
        1 << (max(-(-n_rows // rows_per_shard), fewest) - 1).bit_length(), MAX_SHARDS
    )


def materialize_with_affected_shards(
    elements: DataFrame, purpose: str, counts: str = "true"
) -> tuple[DataFrame, AffectedShards]:
    """Materialize ``elements`` and collect the affected shards in the same pass.

    Only rows matching the SQL predicate ``counts`` mark their shard as affected.
    """
    shard_expr = f"IF({counts}, {shard_sql('osm_id')}, NULL)"
    agg_exprs = (
        f"collect_set(IF(osm_element = '{kind}', {shard_expr}, NULL))"
        for kind in ELEMENT_KINDS
    )
    df, shard_ids = materialize_with_metric(
        elements, purpose, f"array({', '.join(agg_exprs)})"
    )
    return df, dict(zip(ELEMENT_KINDS, shard_ids))


class ShardedTable(NamedTuple):
    """A table for elements of the given ``kinds``, sharded by the element id column ``key``."""

    name: str
    schema: str
    key: str = "osm_id"
    kinds: tuple[str, ...] = ELEMENT_KINDS


class _Shard(NamedTuple):
    """A shard's path relative to the output folder (``None`` if empty) and its row count.

    Row counts are not tracked for single-shard tables.
    """

    path: str | None = None
    n_rows: int = 0


@dataclass(frozen=True)
class ShardedFolder:
    """The sharded tables in an output folder, optionally pruned with :meth:`around`.

    An instance constructed directly rather than with :meth:`open` starts empty, and publishing it
    replaces the folder's existing tables.
    """

    spark: SparkSession
    path: str
    notes: Mapping[str, str] = field(default_factory=dict)
    _shards: Mapping[str, Sequence[_Shard]] = field(default_factory=dict)
    _touched: AffectedShards | None = None
    _touched_in: Mapping[ShardedTable, AffectedShards] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, tables: Iterable[ShardedTable]
    ) -> ShardedFolder:
        """Open the current snapshot at ``path``. Unsharded ``tables`` count as one shard each."""
        release = find_latest_release(spark, path)
        notes, release_prefix = (
            (release.notes(), f"{release.name}/") if release else ({}, "")
        )
        manifest = SharedPath(spark, f"{path}/{release_prefix}{_SHARD_MANIFEST}")
        if manifest.exists():
            manifest_items = json.loads(manifest.read_text()).items()
            shards = {
                name: [_Shard(*entry) for entry in entries]
                for name, entries in manifest_items
            }
        else:
            unsharded_paths = (
                (table.name, f"{release_prefix}{table.name}.parquet")
                for table in tables
            )
            shards = {
                name: [_Shard(relative_path)]
                for name, relative_path in unsharded_paths
                if SharedPath(spark, f"{path}/{relative_path}").exists()
            }
        return cls(spark, path.rstrip("/"), notes, shards)

    def holds(self, table: ShardedTable) -> bool:
        return table.name in self._shards

    def around(
        self, affected_shards: AffectedShards, *tables: ShardedTable
    ) -> ShardedFolder:
        """Return a view with ``tables`` (all tables by default) pruned to the affected shards."""
        if tables:
            return replace(
                self,
                _touched_in={
                    **self._touched_in,
                    **dict.fromkeys(tables, affected_shards),
                },
            )
        return replace(self, _touched=affected_shards)

    def sized_for(self, tables: Mapping[ShardedTable, DataFrame]) -> ShardedFolder:
        """Return a copy with only empty ``tables``, each with enough shards for its DataFrame."""
        shards = {
            table.name: [_Shard()] * compute_shard_count(df)
            for table, df in tables.items()
        }
        return replace(self, _shards=shards)

    def read(self, table: ShardedTable) -> DataFrame:
        """Read the selected shards' current rows; empty if the table has never been written."""
        return self._rows(table, self._in_view(table))

    def releases_in_use(self) -> set[str]:
        """Return the names of releases that contain a current shard and must not be expired."""
        shards = (
            shard for table_shards in self._shards.values() for shard in table_shards
        )
        return {shard.path.partition("/")[0] for shard in shards if shard.path}

    def publish(
        self,
        new_rows: Mapping[ShardedTable, DataFrame],
        reports: Mapping[str, DataFrame],
        notes: Mapping[str, object],
        label: str = "",
    ) -> Release:
        """Atomically overwrite the rows :meth:`read` returns for each table in ``new_rows``."""
        tables = dict(reports)
        layouts = {}
        retained_shards = {}
        for table, df in new_rows.items():
            if self._in_view(table):
                df, retained_shards[table] = self._plan(table, df)
                tables[table.name] = _repartition_by_shard(
                    df, table.key, len(retained_shards[table])
                )
                layouts[table.name] = Layout(
                    folders_by="shard" if len(retained_shards[table]) > 1 else None
                )

        def write_manifest(release: Release) -> dict[str, DataFrame]:
            shards = dict(self._shards)
            for table, table_shards in retained_shards.items():
                written = _collect_written_shards(release, table, len(table_shards))
                shards[table.name] = [
                    written.get(i, shard) for i, shard in enumerate(table_shards)
                ]
            SharedPath(self.spark, f"{release.path}/{_SHARD_MANIFEST}").write_text(
                json.dumps(shards)
            )
            return {}

        return publish(self.path, tables, layouts, label, write_manifest, notes)

    def _of(self, table: ShardedTable) -> Sequence[_Shard]:
        return self._shards.get(table.name, [_Shard()])

    def _in_view(self, table: ShardedTable) -> set[int]:
        n_shards = len(self._of(table))
        affected_shards = self._touched_in.get(table, self._touched)
        if affected_shards is None or not self.holds(table):
            return set(range(n_shards))
        return {
            shard_id % n_shards
            for kind in table.kinds
            for shard_id in affected_shards[kind]
        }

    def _rows(self, table: ShardedTable, shard_ids: Iterable[int]) -> DataFrame:
        shards = self._of(table)
        paths = [
            f"{self.path}/{shards[i].path}" for i in sorted(shard_ids) if shards[i].path
        ]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _plan(
        self, table: ShardedTable, df: DataFrame
    ) -> tuple[DataFrame, list[_Shard]]:
        """Return the rows to write and the new shard list, with only retained shards populated."""
        shards = self._of(table)
        selected_ids = self._in_view(table)
        n_rows = sum(shard.n_rows for shard in shards) if len(shards) > 1 else None
        n_target_shards = compute_shard_count(df, n_rows)
        if self.holds(table) and n_target_shards < _RESHARD_GROWTH_FACTOR * len(shards):
            return df, [
                _Shard() if i in selected_ids else shard
                for i, shard in enumerate(shards)
            ]
        if unselected_ids := set(range(len(shards))) - selected_ids:
            df = df.unionByName(self._rows(table, unselected_ids))
        return df, [_Shard()] * n_target_shards


def _repartition_by_shard(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add the ``shard`` column and rebalance on it to minimize the number of files per shard."""
    if n_shards == 1:
        return df
    sharded = df.withColumn("shard", expr(shard_sql(key, n_shards)))
    return sharded.hint("rebalance", "shard").sortWithinPartitions("shard", key)


def _collect_written_shards(
    release: Release, table: ShardedTable, n_shards: int
) -> dict[int, _Shard]:
    relative_path = f"{release.name}/{table.name}.parquet"
    if n_shards == 1:
        return {0: _Shard(relative_path)}
    row_counts = (
        release.read(table.name, f"{table.schema}, shard int").groupBy("shard").count()
    )
    return {
        i: _Shard(f"{relative_path}/shard={i}", n_rows)
        for i, n_rows in row_counts.collect()
    }
