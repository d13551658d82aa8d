"""Read directories of raw files, one row per file, as ``path, modificationTime, content``.

An archive has one file per listing, far too many paths to hold on the driver. Spark's own scan also
skips zero-byte files, which here are failed downloads that must be reported. Executors therefore
list the directories breadth-first into a manifest, and separate tasks read the files in it.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.streaming import DataStreamReader

from landloom.model import union_all
from landloom.runtime import materialize_with_metric
from landloom.sources.paths import SharedPath

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "nanos": pa.int64(),
    }
)

# Matches the hidden files and directories that Spark's readers skip.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")

_BYTES_PER_TASK = 32 << 20
_FILES_PER_TASK = 10_000
_FOLDERS_PER_TASK = 100

# By default, a stream ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


class _FileSystemRoot(NamedTuple):
    """The root of a file system, as a Spark path and as a URI."""

    root: str
    uri: str

    def connect(self) -> tuple[fs.FileSystem, Callable[[str], str]]:
        """Return a PyArrow file system for use in a task and a function mapping Spark paths to it."""
        filesystem, base_path = fs.FileSystem.from_uri(self.uri)
        return (
            filesystem,
            lambda path: f"{base_path.rstrip('/')}/{path.removeprefix(self.root)}",
        )

    def reaches(self, path: str) -> bool:
        try:
            filesystem, resolve_path = self.connect()
            return (
                filesystem.get_file_info(resolve_path(path)).type
                != fs.FileType.NotFound
            )
        except (pa.ArrowException, OSError):
            return False


def _build_reader_options(endings: Sequence[str]) -> dict[str, str]:
    return {
        "pathGlobFilter": f"*{{{','.join(endings)}}}",
        "recursiveFileLookup": "true",
    }


def read_files(spark: SparkSession, folder: str, endings: tuple[str, ...]) -> DataFrame:
    """Read all files under ``folder`` with a suffix in ``endings``, including empty files.

    A file is opened only if its ``content`` is used.
    """
    source_path = SharedPath(spark, folder)
    if not (starts := source_path.matches()):
        raise FileNotFoundError(f"{folder} does not exist")
    storage = _FileSystemRoot(str(source_path.root()), source_path.root().uri())
    if not storage.reaches(starts[0]):
        return _read_through_hadoop(spark, folder, starts, endings)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, resolve_path = storage.connect()

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_stream(
                resolve_path(path), compression=None
            ) as file:
                return file.read()

        for paths in batches:
            yield pa.array(
                map(read_bytes, paths.to_pylist()), pa.binary(), size=len(paths)
            )

    manifest, n_files, n_bytes = _list_files(spark, storage, starts, endings)
    n_tasks = max(
        _compute_task_count(spark, n_files, _FILES_PER_TASK),
        math.ceil(n_bytes / _BYTES_PER_TASK),
    )
    return manifest.repartition(n_tasks, "path").select(
        "path",
        expr("timestamp_millis(nanos DIV 1000000) AS modificationTime"),
        arrow_udf(read_contents, "binary")("path").alias("content"),
    )


def _compute_task_count(spark: SparkSession, n_items: int, most_per_task: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(min(n_items, cores), math.ceil(n_items / most_per_task), 1)


def _iter_directory(files: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's entries, listed lazily on a local file system and eagerly otherwise."""
    if isinstance(files, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (files.get_file_info(entry.path) for entry in entries)
    else:
        yield from files.get_file_info(fs.FileSelector(folder))


def _list_files(
    spark: SparkSession,
    storage: _FileSystemRoot,
    starts: Sequence[str],
    endings: tuple[str, ...],
) -> tuple[DataFrame, int, int]:
    """List ``starts`` recursively and return the file manifest, file count and total bytes."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, resolve_path = storage.connect()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            candidates = [(path, filesystem.get_file_info(resolve_path(path)))]
            if not candidates[0][1].is_file:
                children = _iter_directory(filesystem, resolve_path(path))
                visible = (
                    info
                    for info in children
                    if not _HIDDEN_PATH_PATTERN.match(f"/{info.base_name}")
                )
                candidates = ((f"{path}/{info.base_name}", info) for info in visible)
            entries = (
                (entry_path, not info.is_file, info.size, info.mtime_ns)
                for entry_path, info in candidates
                if info.type == fs.FileType.Directory
                or (info.is_file and entry_path.endswith(endings))
            )
            while chunk := list(itertools.islice(entries, _FILES_PER_TASK)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunk, pa.struct(_FILE_ENTRY_SCHEMA))
                )

    schema = "path string, is_folder boolean, length bigint, nanos bigint"
    totals_sql = (
        "array(count_if(is_folder), count_if(NOT is_folder), nvl(sum(length), 0))"
    )
    pending_df = spark.createDataFrame(pa.table({"path": starts}))
    n_pending = len(starts)
    level_dfs, n_files, n_bytes = [], 0, 0
    while n_pending:
        repartitioned_df = pending_df.repartition(
            _compute_task_count(spark, n_pending, _FOLDERS_PER_TASK)
        )
        entries_df = repartitioned_df.mapInArrow(list_entries, schema)
        entries_df, totals = materialize_with_metric(entries_df, "files", totals_sql)
        n_pending = totals[0]
        n_files = n_files + totals[1]
        n_bytes = n_bytes + totals[2]
        pending_df = entries_df.filter("is_folder").select("path")
        level_dfs.append(entries_df.filter("NOT is_folder"))
    return union_all(level_dfs), n_files, n_bytes


def _read_through_hadoop(
    spark: SparkSession, folder: str, starts: Sequence[str], endings: tuple[str, ...]
) -> DataFrame:
    """Read from storage that only Spark can open. The driver lists all files, even empty ones."""
    files_df = spark.read.load(
        folder, "binaryFile", _SCHEMA, **_build_reader_options(endings)
    ).drop("length")
    empty_files = [
        (path, b"")
        for start in starts
        for path in SharedPath(spark, start).empty_files()
        if path.endswith(endings)
        and not _HIDDEN_PATH_PATTERN.search(path.removeprefix(start))
    ]
    return union_all(
        [files_df, spark.createDataFrame(empty_files, "path string, content binary")]
    )


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def stream_files(
    spark: SparkSession, folder: str, endings: Sequence[str], files_per_batch: int
) -> DataFrame:
    """Stream the non-empty files under ``folder``. Files must be moved in once fully written."""
    reader = file_stream(spark, files_per_batch)
    return reader.load(folder, "binaryFile", _SCHEMA, **_build_reader_options(endings))


def create_file_stream_reader(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read the ``path`` of each file in a micro-batch from the checkpoint's source log.

    Empty files are included. The stream must be stateless and have a single source.
    """
    log_glob = f"{checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = spark.read.json(log_glob, "path string, batchId bigint")
    path_sql = "url_decode(replace(replace(path, ':///', ':/'), '+', '%2B')) AS path"
    return entries_df.filter(col("batchId") == batch_id).selectExpr(path_sql)
