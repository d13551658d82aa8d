"""Look up elements in a large table, using partition pruning and data skipping to limit reads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright

from landloom import runtime
from landloom.bitmaps import IdBitmap
from landloom.functions.arrays import is_in_sql
from landloom.model import ELEMENT_KEY, ELEMENT_KINDS, build_element_bitmap
from landloom.runtime import join_lookup, materialize_with_metric, prefilter
from landloom.sources.shards import RANGE_BITS, shard_sql

# A longer predicate would make the generated code of a scan too large for the JVM to compile.
MAX_RANGES = 32

# Ids are bucketed into at most this many cells, using the smallest of these bit shifts that fits.
_MOST_CELLS = 1 << 16
_CELL_BITS = (0, RANGE_BITS, 20, 28, 36, 44, 52)

# Up to this many keys are aggregated in a single task to avoid a shuffle.
_MAX_SINGLE_TASK_KEYS = 500_000

# Above this many values, filter the scan with a bitmap, which costs a job but is much smaller.
_MAX_PLAIN_VALUES = 200_000

_ELEMENT_KEY_SQL = ", ".join(ELEMENT_KEY)


class ElementLookup:
    """Materialized rows of element keys, with filters that let a scan skip all other elements.

    Three filters apply to the scan. A table partitioned by ``shard`` is pruned to the requested
    kinds and ids. Parquet skips the row groups and pages outside a few id ranges that cover all
    requested ids. The remaining rows are matched against the keys without a shuffle.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self.count = materialize_with_metric(rows, "wanted", "count(*)")

    def narrowed(
        self, table: DataFrame, kinds: Sequence[str] = ELEMENT_KINDS
    ) -> DataFrame:
        """Prune ``table`` to the partitions and id ranges covering the lookup keys of ``kinds``."""
        n_shards = (
            table.schema["shard"].metadata["n_shards"]
            if "shard" in table.columns
            else None
        )
        cells_by_kind = {
            kind: self._cells.filter(pc.field("osm_element") == kind) for kind in kinds
        }
        cells_by_kind = {
            kind: cells for kind, cells in cells_by_kind.items() if len(cells)
        }
        partition_predicates, id_predicates = [], []
        for kind, cells in cells_by_kind.items():
            min_ids = cells["first"].to_numpy()
            max_ids = cells["last"].to_numpy()
            ranges = coalesce_ranges(min_ids, max_ids, MAX_RANGES // len(cells_by_kind))
            predicate = f"osm_element = '{kind}'"
            id_predicates.append(f"{predicate} AND {in_ranges_sql('osm_id', ranges)}")
            if n_shards and not cells["shard"].null_count:
                predicate += (
                    f" AND {is_in_sql('shard', cells['shard'].to_numpy() % n_shards)}"
                )
            partition_predicates.append(predicate)
        for predicates in (partition_predicates, id_predicates):
            table = table.filter(" OR ".join(predicates) or "false")
        return table.drop("shard")

    def joined(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``table`` to the lookup rows by element key, shuffling only rows that may match."""
        keys = self.rows if how == "inner" else self.rows.select(ELEMENT_KEY)
        if self.count * len(keys.columns) <= min(
            _MAX_PLAIN_VALUES, runtime.MAX_BROADCAST_ROWS
        ):
            return table.join(broadcast(keys), ELEMENT_KEY, how)
        if self._bitmap.is_small:
            candidates = self._bitmap.filter(
                table, col("osm_element"), "osm_id", "left_semi"
            )
            if how == "left_semi":
                return candidates.select(
                    *ELEMENT_KEY, *candidates.drop(*ELEMENT_KEY).columns
                )
        else:
            candidates = prefilter(table, keys, self.count, _ELEMENT_KEY_SQL)
        return join_lookup(
            candidates, keys if how == "inner" else keys.distinct(), ELEMENT_KEY, how
        )

    def found_in(
        self, table: DataFrame, kinds: Sequence[str] = ELEMENT_KINDS
    ) -> DataFrame:
        """Return the rows of ``table`` that match the lookup keys of ``kinds``."""
        return self.joined(self.narrowed(table, kinds), "left_semi")

    @cached_property
    def _bitmap(self) -> IdBitmap:
        return build_element_bitmap(self.rows)

    @cached_property
    def _cells(self) -> pa.Table:
        """Per-cell statistics: kind, ``first`` and ``last`` id, and ``shard`` if it has only one."""
        keys = (
            self.rows.coalesce(1) if self.count <= _MAX_SINGLE_TASK_KEYS else self.rows
        )
        for bits in _CELL_BITS[self.count > _MAX_SINGLE_TASK_KEYS :]:
            shard = shard_sql("min(osm_id)") if bits <= RANGE_BITS else "int(NULL)"
            cells = keys.groupBy(
                "osm_element", shiftright("osm_id", bits).alias("cell")
            ).agg(
                expr("min(osm_id) AS first"),
                expr("max(osm_id) AS last"),
                expr(f"{shard} AS shard"),
            )
            cell_stats = (
                cells.filter("first IS NOT NULL").limit(_MOST_CELLS + 1).toArrow()
            )
            if len(cell_stats) <= _MOST_CELLS:
                break
        return cell_stats.sort_by("first")


def coalesce_ranges(
    min_ids: np.ndarray, max_ids: np.ndarray, most: int
) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``most`` ranges, splitting at the widest gaps."""
    # Unsigned subtraction avoids overflow, even between the smallest and largest possible ids.
    gaps = min_ids[1:].view(np.uint64) - max_ids[:-1].view(np.uint64)
    widest = np.argsort(gaps, kind="stable")[::-1][: most - 1]
    starts = [0, *(np.sort(widest[gaps[widest] > 1]) + 1), len(min_ids)]
    return [
        (int(min_ids[start]), int(max_ids[stop - 1]))
        for start, stop in pairwise(starts)
    ]


def in_ranges_sql(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a binary-search SQL predicate over sorted ranges that supports Parquet pushdown."""

    def exclude_gaps_sql(subranges: Sequence[tuple[int, int]]) -> str:
        if len(subranges) == 1:
            return ""
        low = subranges[: len(subranges) // 2]
        high = subranges[len(subranges) // 2 :]
        low_predicate = f"{column} <= {low[-1][1]}L{exclude_gaps_sql(low)}"
        return f" AND ({low_predicate} OR {column} >= {high[0][0]}L{exclude_gaps_sql(high)})"

    return f"{column} >= {ranges[0][0]}L AND {column} <= {ranges[-1][1]}L{exclude_gaps_sql(ranges)}"
