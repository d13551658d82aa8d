"""Helpers for starting streams that publish each batch exactly once across restarts."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landloom.runtime import tidying_up, with_settings
from landloom.sources.releases import Release, list_releases

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_path(output: str) -> str:
    return f"{output}/_checkpoint"


def batch_label(batch_id: int) -> str:
    """Return the label that a micro-batch's release must use."""
    return f"batch{batch_id}"


def is_streaming_release(release: Release) -> bool:
    """Return whether the release was published by a streaming query."""
    return bool(re.fullmatch(r"batch\d+", release.label))


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a stream with its checkpoint in ``output``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path(output))
        .trigger(**trigger)
        .start()
    )


def write_release_per_batch(
    stream_df: DataFrame, output: str, publish_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``publish_batch`` to write one release per batch to ``output``.

    Releases must be labeled by batch id. Spark may replay the last batch after a restart, so a
    batch whose release is already committed is skipped.
    """
    committed_labels = {
        release.label for release in list_releases(stream_df.sparkSession, output)
    }

    @tidying_up()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_label(batch_id) in committed_labels:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            publish_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def use_rocksdb_state_store(
    spark: SparkSession, partitions: int | None
) -> AbstractContextManager:
    """Use the RocksDB state store for streams first started in this context.

    State that never expires must stay off the JVM heap. The partition count defaults to one per
    core. Both the provider and the partition count are fixed for the lifetime of the checkpoint.
    """
    n_partitions = partitions or spark.sparkContext.defaultParallelism
    return with_settings(
        spark, {**_ROCKSDB_CONF, "spark.sql.shuffle.partitions": n_partitions}
    )
