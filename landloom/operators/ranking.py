"""Number and rank rows without moving a whole table into a single partition."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
)

from landloom.runtime import join_lookup, materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> NumberedRows:
    """Add consecutive 1-based row numbers as column ``name``, ordered by a unique key.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. Partitions are materialized first, as their bounds are randomly sampled.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn(name, monotonically_increasing_id()), "numbered"
    )
    partition_id = f"int(shiftright({name}, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=1)
    )
    row_number = expr(
        f"array({offsets})[{partition_id}] + ({name} & {2**_ROW_OFFSET_BITS - 1})"
    )
    return NumberedRows(
        indexed.withColumn(name, row_number), sum(partition_sizes.values())
    )


def with_next(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``next``: the ``order_by`` values of the next row in the group, or null for the last row.

    ``bucket`` must be non-null and split the sort order into contiguous ranges, such as hours. Each
    bucket of a group is sorted independently, and only its first row is compared across buckets.
    """
    sort_key = struct(*order_by)
    bucket_cols = [*group_cols, "stretch"]
    bucketed = df.withColumn("stretch", bucket)
    bucket_starts = bucketed.groupBy(bucket_cols).agg(F.min(sort_key).alias("first"))
    next_bucket_start = lead("first").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    )
    next_in_bucket = lead(sort_key).over(
        Window.partitionBy(bucket_cols).orderBy(*order_by)
    )
    joined = bucketed.join(
        bucket_starts.select(*bucket_cols, next_bucket_start.alias("beyond")),
        bucket_cols,
    )
    return joined.select(
        *df.columns, coalesce(next_in_bucket, col("beyond")).alias("next")
    )


def keep_best_tier(
    df: DataFrame, group_col: str, tier_col: str, priority_order: Sequence[str]
) -> DataFrame:
    """Keep the rows in the highest-priority tier present for each value of ``group_col``."""
    tiers = lit(list(priority_order)).cast("array<string>")
    ranked = df.withColumn("rank", array_position(tiers, col(tier_col))).filter(
        "rank > 0"
    )
    best_ranks = ranked.groupBy(group_col).agg(F.min("rank").alias("rank"))
    return join_lookup(ranked, best_ranks, [group_col, "rank"], "left_semi").select(
        *df.columns
    )
