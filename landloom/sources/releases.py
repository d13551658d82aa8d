"""Versioned output directories with atomic commits.

A job never modifies the output of an earlier run. It writes its tables to the next numbered
subdirectory of its output directory, a *release*, and writes a commit marker last::

    <output>/00000001/map_nodes.parquet/...
    <output>/00000001/_COMPLETE

Readers see only committed releases. An interrupted run therefore leaves the previous tables
current, related tables change atomically, and a job can read the directory it writes to.
Overwritten tables are read from the latest release; append-only tables are read from all releases.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from landloom.runtime import run_concurrently
from landloom.sources.paths import SharedPath

_RELEASE_NUMBER_WIDTH = 8
_RELEASE_GLOB = "[0-9]" * _RELEASE_NUMBER_WIDTH + "*"
_COMMIT_MARKER = "_COMPLETE"

# Every 8th release compacts the index rows of the last 8, every 64th of the last 64, and so on.
_GATHER_EVERY = 8

# One scan may span the directories of several releases, and JSON strings may be of any length.
_READ_OPTIONS = {"ignoreInvalidPartitionPaths": True, "maxStringLen": 2**31 - 1}


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. ``folders_by`` names one or more non-null partition columns."""

    file_format: str = "parquet"
    folders_by: str | tuple[str, ...] | None = None
    compression: str | None = None


PARQUET = Layout()


@dataclass(frozen=True)
class Release:
    """A set of tables committed together. ``label`` identifies the batch to a restarted stream."""

    spark: SparkSession
    path: str
    _schemas: Mapping[str, str] = field(default_factory=dict, repr=False, compare=False)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def label(self) -> str:
        return self.name[_RELEASE_NUMBER_WIDTH + 1 :]

    def notes(self) -> dict[str, str]:
        """Return the release-level key-value metadata recorded by the job."""
        paths = SharedPath(self.spark, self.path).glob("_*=*")
        return dict(path.rpartition("/_")[2].split("=") for path in paths)

    def table_path(self, name: str, layout: Layout = PARQUET) -> str:
        return f"{self.path}/{name}.{layout.file_format}"

    def read(
        self, name: str, schema: str | None = None, layout: Layout = PARQUET
    ) -> DataFrame:
        """Read one table of this release."""
        paths = [self.table_path(name, layout)]
        return _read_paths(self.spark, paths, schema or self._schemas.get(name), layout)


def publish(
    folder: str,
    tables: Mapping[str, DataFrame],
    layouts: Mapping[str, Layout] | None = None,
    label: str = "",
    derived: Callable[[Release], Mapping[str, DataFrame]] | None = None,
    notes: Mapping[str, object] | None = None,
) -> Release:
    """Write ``tables`` as the next release of ``folder``. Concurrent writers are not supported.

    The ``derived`` callback can return additional tables computed from those just written.
    """
    spark = next(iter(tables.values())).sparkSession
    last_path = next(SharedPath(spark, folder).glob_backwards(_RELEASE_GLOB), None)
    number = (
        int(last_path.rpartition("/")[2][:_RELEASE_NUMBER_WIDTH]) + 1
        if last_path
        else 1
    )
    path = f"{folder.rstrip('/')}/{number:0{_RELEASE_NUMBER_WIDTH}}" + (
        f"-{label}" if label else ""
    )
    schemas: dict[str, str] = {}
    release = Release(spark, path, schemas)

    def write_table(name: str, df: DataFrame) -> None:
        layout = (layouts or {}).get(name, PARQUET)
        target_path = release.table_path(name, layout)
        options = {"compression": layout.compression} if layout.compression else {}
        df.write.save(
            target_path, layout.file_format, partitionBy=layout.folders_by, **options
        )
        schemas[name] = df.schema.toDDL()

    def write_tables(dfs_by_name: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            spark,
            *(functools.partial(write_table, *table) for table in dfs_by_name.items()),
        )

    write_tables(tables)
    if derived and (derived_tables := derived(release)):
        write_tables(derived_tables)
    for name, value in (notes or {}).items():
        SharedPath(spark, f"{path}/_{name}={value}").create_marker()
    SharedPath(spark, f"{path}/{_COMMIT_MARKER}").create_marker()
    return release


def list_releases(spark: SparkSession, folder: str) -> list[Release]:
    """List the committed releases in ``folder``, oldest first."""
    markers = SharedPath(spark, folder).glob(f"{_RELEASE_GLOB}/{_COMMIT_MARKER}")
    return [Release(spark, marker.rpartition("/")[0]) for marker in markers]


def find_latest_release(spark: SparkSession, folder: str) -> Release | None:
    """Return the latest committed release in ``folder``, if any, without checking older ones."""
    candidates = SharedPath(spark, folder).glob_backwards(_RELEASE_GLOB)
    committed = (
        path
        for path in candidates
        if SharedPath(spark, f"{path}/{_COMMIT_MARKER}").exists()
    )
    return next((Release(spark, path) for path in committed), None)


def require_latest_release(spark: SparkSession, folder: str) -> Release:
    """Like :func:`find_latest_release`, but raise ``FileNotFoundError`` if there is no release."""
    if not (release := find_latest_release(spark, folder)):
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return release


def read_appended(
    spark: SparkSession, folder: str, name: str, schema: str, layout: Layout = PARQUET
) -> DataFrame:
    """Read the append-only table ``name`` across all committed releases in ``folder``."""
    existing_paths = set(
        SharedPath(spark, folder).glob(f"{_RELEASE_GLOB}/{name}.{layout.file_format}")
    )
    paths = (
        release.table_path(name, layout) for release in list_releases(spark, folder)
    )
    return _read_paths(
        spark, [path for path in paths if path in existing_paths], schema, layout
    )


@dataclass(frozen=True)
class Index:
    """A narrow, frequently read table that every release appends to.

    Some releases also store a compacted copy of earlier rows, so reading n releases touches about
    log n directories. ``thin`` may drop rows that later ones supersede.
    """

    name: str
    schema: str
    thin: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return self._rows(spark, self._paths(list_releases(spark, folder), 0))

    def gathered(self, release: Release) -> dict[str, DataFrame]:
        """Return the compacted table for a release being published, if compaction is due."""
        previous = list_releases(release.spark, release.path.rpartition("/")[0])
        if (span := _compaction_span(len(previous) + 1)) == 1:
            return {}
        paths = [
            release.table_path(self.name),
            *self._paths(previous, len(previous) + 1 - span),
        ]
        return {
            f"{self.name}_of_{span}": self._rows(release.spark, paths).hint("rebalance")
        }

    def _paths(self, releases: list[Release], n_skipped: int) -> list[str]:
        paths, n_remaining = [], len(releases)
        while n_remaining > n_skipped:
            release = releases[n_remaining - 1]
            span = _compaction_span(n_remaining)
            path = release.table_path(f"{self.name}_of_{span}")
            if span == 1 or not SharedPath(release.spark, path).exists():
                path, span = release.table_path(self.name), 1
            paths.append(path)
            n_remaining -= span
        return paths

    def _rows(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return self.thin(_read_paths(spark, paths, self.schema, PARQUET))


def _compaction_span(position: int) -> int:
    """Return how many releases are compacted into the release at this 1-based ``position``."""
    return (
        1
        if position % _GATHER_EVERY
        else _GATHER_EVERY * _compaction_span(position // _GATHER_EVERY)
    )


def _read_paths(
    spark: SparkSession, paths: list[str], schema: str | None, layout: Layout
) -> DataFrame:
    df = spark.read.load(paths, layout.file_format, schema, **_READ_OPTIONS)
    if not layout.folders_by:
        return df
    # Spark writes empty-string partition values to the null partition, so restore them on read.
    return df.withColumn(layout.folders_by, coalesce(layout.folders_by, lit("")))
