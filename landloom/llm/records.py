"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

Dataset layout::

    records/*.rec     the records, sorted by doc_id across files taken in name order
    index.parquet     doc_id, file, offset, n_bytes, n_tokens of each record
    files.parquet     file, n_records, n_bytes, n_tokens, first_token of each file; written last

Record format (all numbers are little-endian)::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload int64 doc_id, uint8 bytes per token id (2 or 4), the token ids
    uint32  masked CRC-32 of the payload

Each task attempt writes uniquely named files, and Spark commits the index rows of only one
attempt. Readers use the two metadata tables, so orphan files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from landloom.llm.batches import sizes_to_offsets, flatten_bytes, runs, slice_batches
from landloom.llm.tables import select_ids_and_texts
from landloom.llm.tokenizing import EncodedBatch, make_batch_encoder
from landloom.sources.paths import SharedPath
from landloom.sources.tables import table_path

FILE_BYTES = 256 << 20

_BATCH_BYTES = 4 << 20
_LENGTH, _CHECKSUM, _DOCUMENT = "<Q", "<I", "<qB"

# Standard CRC mask offset. Masking avoids degenerate checksums of data that embeds checksums.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, n_tokens long"
_FILES_SCHEMA = (
    "file string, n_records long, n_bytes long, n_tokens long, first_token long"
)


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by ``_MASK_DELTA``."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int, ids: np.ndarray) -> bytes:
    """Serialize one document as a length-delimited record."""
    width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = struct.pack(_DOCUMENT, doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_record(stream: BinaryIO, file_name: str) -> tuple[int, np.ndarray]:
    """Read the next ``(doc_id, ids)`` record. Raise ``ValueError`` if truncated or corrupt."""

    def read_verified(n_bytes: int) -> bytes:
        data = stream.read(n_bytes)
        checksum = stream.read(struct.calcsize(_CHECKSUM))
        if len(data) != n_bytes or checksum != masked_checksum(data):
            raise ValueError(
                f"a record of {file_name} is cut off or fails its checksum"
            )
        return data

    payload = read_verified(
        *struct.unpack(_LENGTH, read_verified(struct.calcsize(_LENGTH)))
    )
    doc_id, width = struct.unpack_from(_DOCUMENT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_DOCUMENT))
    return doc_id, ids.astype("<u4")


def write_records(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the records to a new ``folder``.

    Null or empty text produces a record containing only ``eos_id``. Rows with a null id are
    dropped. Rows with duplicate ids each produce a record, ordered by text. Other columns are
    ignored, and empty input produces a dataset with no records. Files roll over once they reach
    ``file_bytes``, but a document is never split across records. The folder must be on storage
    that PyArrow can access from the executors.
    """
    encode = make_batch_encoder(documents.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        return (encoded.ended_by(eos_id) for encoded in encode(batches))

    _write_dataset(select_ids_and_texts(documents), encode_batches, folder, file_bytes)


def write_sequences(
    sequences: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write packed ``sequence_id, ids`` rows in the same format as :func:`write_records`.

    ``sequence_id`` is stored as ``doc_id``. ``ids`` holds little-endian 32-bit integers, and the
    job fails if its length is not a multiple of four. Null ``ids`` produce a record with no
    tokens. Rows with a null ``sequence_id`` are dropped, and duplicate rows each produce a record.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in slice_batches(batches, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            if (offsets % 4).any():
                raise ValueError("ids must have four bytes for each token")
            yield EncodedBatch(batch, data.view("<u4"), offsets // 4)

    df = sequences.selectExpr(
        "bigint(sequence_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    _write_dataset(df, unpack_batches, folder, file_bytes)


def _write_dataset(
    df: DataFrame,
    encode_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]],
    folder: str,
    file_bytes: int,
) -> None:
    """Write records sorted by ``doc_id`` and content, then the ``index`` and ``files`` tables."""
    spark = df.sparkSession
    if SharedPath(spark, folder).exists():
        raise FileExistsError(folder)
    uri = _records_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path)
        encoded_batches = encode_batches(batches)
        for file_index, first_batch in enumerate(encoded_batches):
            name = f"{TaskContext.get().partitionId():08}-{file_index:05}-{uuid.uuid4().hex[:12]}.rec"
            with filesystem.open_output_stream(f"{path}/{name}") as stream:
                for encoded in itertools.chain([first_batch], encoded_batches):
                    yield _append_records(stream, name, encoded)
                    if stream.tell() >= file_bytes:
                        break

    valid_df = df.filter("doc_id IS NOT NULL")
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(*df.columns)
    sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        table_path(folder, "index")
    )

    totals = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    files = (
        read_index(spark, folder)
        .groupBy("file")
        .agg(count("*").alias("n_records"), *totals)
    )
    # The unpartitioned window is safe: it has one small row per file, regardless of record count.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("first_token", first_token).write.parquet(
        table_path(folder, "files")
    )


def _append_records(
    stream: pa.NativeFile, name: str, encoded: EncodedBatch
) -> pa.RecordBatch:
    """Append a batch of records to ``stream`` and return their index rows."""
    doc_ids = encoded.rows["doc_id"]
    ids = np.split(encoded.ids, encoded.bounds[1:-1])
    records = list(map(frame_record, doc_ids.to_numpy().tolist(), ids))
    offsets = stream.tell() + sizes_to_offsets([len(record) for record in records])
    stream.write(b"".join(records))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "file": pa.repeat(name, len(records)),
            "offset": offsets[:-1],
            "n_bytes": np.diff(offsets),
            "n_tokens": np.diff(encoded.bounds),
        }
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, with ``doc_id, file, offset, n_bytes, n_tokens`` for each record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(table_path(folder, "index"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all files into ``doc_id, start, ids``, where ``start`` is the global token offset."""
    uri = _records_uri(spark, folder)

    def scan_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for file_info in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            name = file_info["file"]
            token_offset = file_info["first_token"]
            with filesystem.open_input_stream(
                f"{path}/{name}", buffer_size=_BATCH_BYTES
            ) as stream:
                for _ in range(file_info["n_records"]):
                    doc_id, ids = read_record(stream, name)
                    yield doc_id, token_offset, ids
                    token_offset += len(ids)

    files = spark.read.schema(_FILES_SCHEMA).parquet(table_path(folder, "files"))
    n_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // FILE_BYTES)
    return files.repartition(n_partitions).mapInArrow(
        lambda batches: _to_record_batches(scan_files(batches), "start"),
        "doc_id long, start long, ids binary",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read ``doc_id, shuffle_key, ids`` in ascending order of a key derived from ``seed``.

    Only the index is shuffled. Each record is fetched by seeking to its offset.
    """
    uri = _records_uri(spark, folder)

    def fetch_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        filesystem, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for first, stop in runs(
                sizes_to_offsets(batch["n_bytes"].to_numpy())[:-1] // _BATCH_BYTES
            ):
                index_rows = batch.slice(first, stop - first).to_pylist()
                locations = sorted((row["file"], row["offset"]) for row in index_rows)
                records = {}
                for name, file_locations in itertools.groupby(
                    locations, lambda loc: loc[0]
                ):
                    with filesystem.open_input_file(f"{path}/{name}") as stream:
                        for location in file_locations:
                            stream.seek(location[1])
                            records[location] = read_record(stream, name)
                for row in index_rows:
                    doc_id, ids = records[row["file"], row["offset"]]
                    yield doc_id, row["shuffle_key"], ids

    index_df = read_index(spark, folder).withColumn(
        "shuffle_key", xxhash64(lit(seed), "doc_id")
    )
    sorted_df = index_df.repartitionByRange("shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(fetch_records(batches), "shuffle_key"),
        "doc_id long, shuffle_key long, ids binary",
    )


def _records_uri(spark: SparkSession, folder: str) -> str:
    return SharedPath(spark, f"{folder.rstrip('/')}/records").uri()


def _to_record_batches(
    records: Iterable[tuple[int, int, np.ndarray]], order_column: str
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for doc_id, order_value, ids in records:
        rows.append({"doc_id": doc_id, order_column: order_value, "ids": ids.tobytes()})
        n_bytes += ids.nbytes
        if n_bytes >= _BATCH_BYTES or len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
