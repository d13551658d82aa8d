"""Deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null ``key``. Rows that share a key are assumed to be identical.

    In streaming queries, unlike batch, Spark does no map-side deduplication before the shuffle, so
    a heavily duplicated key would overload one task. Each Arrow batch is deduplicated first to
    avoid this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_indices = batch[key].dictionary_encode().indices
            yield batch.take(np.unique(key_indices, return_index=True)[1])

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
