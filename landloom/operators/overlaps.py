"""Count overlaps between sets without enumerating the overlapping pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from landloom.runtime import join_lookup, materialize_with_metric

HUB_THRESHOLD_WORDS = 64


def count_overlaps(
    memberships: DataFrame, hub_threshold_words: int = HUB_THRESHOLD_WORDS
) -> DataFrame:
    """Return ``set_id, n_overlaps``: the exact number of other sets sharing an item with each set.

    ``memberships`` holds distinct bigint pairs ``set_id, item``. The sets containing an item are
    encoded as a bitmap of 64-bit words, and a set's overlaps are the union of its items' bitmaps.

    A *hub* is a hot key: an item whose bitmap is longer than ``hub_threshold_words``. Joining that
    bitmap to each of its sets would be quadratic, so the union over a set's largest hubs is
    computed once for all sets with the same ones, and each set counts only the additional bits
    from its remaining items.
    """
    bitmaps = memberships.groupBy("item", expr("shiftright(set_id, 6) AS word")).agg(
        expr("bit_or(shiftleft(1L, int(set_id & 63))) AS bits")
    )

    def union_bitmaps(group_col: str, items: DataFrame) -> DataFrame:
        words = items.join(bitmaps, "item").groupBy(group_col, "word")
        return words.agg(bit_or("bits").alias("bits"))

    def count_bits(group_col: str, words: DataFrame) -> DataFrame:
        return words.groupBy(group_col).agg(expr("sum(bit_count(bits)) AS n_sets"))

    hubs, n_hubs = materialize_with_metric(
        bitmaps.groupBy("item").count().filter(f"count > {hub_threshold_words}"),
        "hubs",
        "count(*)",
    )
    if not n_hubs:
        counts = count_bits("set_id", union_bitmaps("set_id", memberships))
    else:
        largest_hubs = (
            memberships.join(hubs, "item")
            .groupBy("set_id")
            .agg(
                expr("max(count) AS most"),
                expr("collect_list(struct(item, count)) AS own"),
            )
            .selectExpr(
                "set_id",
                "sort_array(filter(own, hub -> 8 * hub.count > most).item) base",
            )
        )
        hub_items = largest_hubs.selectExpr("set_id", "base", "explode(base) AS item")
        hub_bitmaps = union_bitmaps("base", hub_items.drop("set_id").distinct())
        remaining_bitmaps = union_bitmaps(
            "set_id", memberships.join(hub_items, ["set_id", "item"], "left_anti")
        )
        additional_bits = join_lookup(
            remaining_bitmaps.join(largest_hubs, "set_id", "left"),
            hub_bitmaps.withColumnRenamed("bits", "counted"),
            ["base", "word"],
            "left",
        ).selectExpr("set_id", "bits & ~coalesce(counted, 0) AS bits")
        hub_overlap_counts = join_lookup(
            largest_hubs, count_bits("base", hub_bitmaps), "base"
        ).drop("base")
        counts = count_bits("set_id", additional_bits).unionByName(hub_overlap_counts)
    return counts.groupBy("set_id").agg(expr("sum(n_sets) - 1 AS n_overlaps"))
