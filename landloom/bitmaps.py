"""Compact id bitmaps that can be broadcast to filter tables without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, bit_or, col, expr, lit, shiftright

from landloom import runtime
from landloom.runtime import broadcast_if_small, materialize_with_metric


class IdBitmap:
    """A bitmap of ids for each of a few ``kinds``, packing 64 consecutive ids into each word.

    Membership is exact. The bitmap needs at most one word per id, and far fewer for dense ids.
    The filtered table is shuffled only if the bitmap is too large to broadcast.
    """

    def __init__(
        self, df: DataFrame, kind: str, id_column: str, kinds: Sequence[str]
    ) -> None:
        self._kinds = list(kinds)
        word_key = self._word(col(kind), id_column).alias("set_word")
        grouped = df.groupBy(col(kind).alias("set_kind"), word_key)
        self._words, self._n_words = materialize_with_metric(
            grouped.agg(bit_or(_bit_mask(id_column)).alias("set_bits")),
            "bitmap",
            "count(*)",
        )

    @property
    def is_small(self) -> bool:
        """Whether the bitmap is small enough to broadcast."""
        return self._n_words <= runtime.MAX_BROADCAST_ROWS

    def filter(
        self, df: DataFrame, kind: Column | str, id_column: str, how: str
    ) -> DataFrame:
        """Return rows whose id is in the bitmap (``left_semi``) or not in it (``left_anti``).

        ``kind`` is either a column holding each row's kind or a literal kind shared by all rows.
        """
        words = self._words
        if isinstance(kind, str):
            words = words.filter(col("set_kind") == kind)
            kind = lit(kind)
        key_matches = self._word(kind, id_column) == col("set_word")
        is_set = _bit_mask(id_column).bitwiseAND(col("set_bits")) != 0
        return df.join(
            broadcast_if_small(words, self._n_words), key_matches & is_set, how
        )

    def _word(self, kind: Column, id_column: str) -> Column:
        kind_index = array_position(lit(self._kinds), kind)
        return (
            shiftright(col(id_column).cast("long"), 6) * (len(self._kinds) + 1)
            + kind_index
        )


def _bit_mask(id_column: str) -> Column:
    return expr(f"shiftleft(1L, int({id_column} & 63))")
