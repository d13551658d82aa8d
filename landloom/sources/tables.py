"""Batch and streaming readers for Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import MapTables
from landloom.sources.files import file_stream
from landloom.sources.paths import SharedPath
from landloom.sources.schemas import INPUT_TABLES
from landloom.sources.stored_map import read_base_tables, open_existing_map

# Maximum files per micro-batch, so a restart during a backlog reprocesses at most one batch.
FILES_PER_BATCH = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``. The table may be a file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_or_table_path(
    spark: SparkSession, folder: str, name: str, suffix: str = ""
) -> str:
    """Return the raw data path for ``name`` if it exists, otherwise the Parquet table path."""
    raw_path = f"{folder.rstrip('/')}/{name}{suffix}"
    return (
        raw_path if SharedPath(spark, raw_path).exists() else table_path(folder, name)
    )


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the input table ``name``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a folder of tables."""
    return read_parquet(spark, table_path(folder, name), name)


def read_map(spark: SparkSession, folder: str) -> MapTables:
    """Read the base tables from a map job's output folder, or from a plain folder of tables."""
    return read_base_tables(open_existing_map(spark, folder))


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read ``path`` as a stream with the declared schema of the input table ``name``."""
    if SharedPath(spark, path).is_file():
        # File streams accept only directories and globs, so match the single file with a glob.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return file_stream(spark, files_per_batch).schema(INPUT_TABLES[name]).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog entries from a Parquet table or a CSV file with a header row.

    In CSV, quotes are escaped by doubling, an empty field is null and ``""`` is an empty string.
    """
    if is_table(path):
        return read_parquet(spark, path, "map_catalog")
    return spark.read.csv(
        path,
        INPUT_TABLES["map_catalog"],
        header=True,
        escape='"',
        multiLine=True,
        nullValue="\0",
        mode="FAILFAST",
    )
