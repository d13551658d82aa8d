"""Readers and writers for the two listing archive formats.

Single-machine crawlers write *listing files*: one pretty-printed JSON file per listing, named
``<site>_<page id>.json``. Landloom jobs write to an *archive directory*, where each run appends a
release of JSON Lines partitioned by site, plus a Parquet index. Listing files can be imported into
an archive directory unchanged. The readers accept either format, and multiple paths at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    struct,
    to_json,
)

from landloom.functions.times import format_day_first, parse_day_first
from landloom.functions.urls import archive_file_name
from landloom.model import union_all
from landloom.runtime import prevent_filter_pushdown, repartition_for_parsing
from landloom.sources.files import read_files
from landloom.sources.paths import SharedPath
from landloom.sources.releases import (
    Index,
    Layout,
    Release,
    list_releases,
    publish,
    read_appended,
)
from landloom.sources.schemas import INPUT_TABLES, LISTING_RECORD
from landloom.sources.tables import is_table, read_parquet

_RECORD_LAYOUT = Layout("json", folders_by="site")
_COMPRESSED_RECORD_LAYOUT = Layout("json", folders_by="site", compression="gzip")
_FILE_LAYOUT = Layout(compression="zstd")
_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LISTING_RECORD.items()
)
_INDEX = Index(
    "index", "site string, page_id string, fetch_id bigint, url string, seed_url string"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    "maxStringLen": str(2**31 - 1),
}


def read_listing_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``file_name, body, origin`` from listing files, listing file tables and archives.

    ``origin`` is ``new`` for records written by Landloom jobs and ``earlier`` otherwise. If a
    listing appears in multiple sources, the first source takes precedence.
    """
    combined, *other_sources = (
        source
        for path in _as_path_list(paths)
        for source in _iter_listing_sources(spark, path)
    )
    for source in other_sources:
        combined = combined.unionByName(
            source.join(combined.select("file_name"), "file_name", "left_anti")
        )
    return combined


def _as_path_list(paths: str | Sequence[str]) -> Sequence[str]:
    return [paths] if isinstance(paths, str) else paths


def _read_standalone_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the listing files at ``path`` outside any release; return ``None`` if there are none."""
    if is_table(path):
        return read_parquet(spark, path, "listing_files")
    if list_releases(spark, path) and not SharedPath(spark, path).has_match("*.json"):
        return None
    files = read_files(spark, path, (".json",)).filter(
        "path NOT LIKE '%/listings.json/%'"
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) body"
    )


def _iter_listing_sources(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    earlier_origin = lit("earlier")
    if standalone_files := _read_standalone_files(spark, path):
        yield standalone_files.withColumn("origin", earlier_origin)
    if not is_table(path) and list_releases(spark, path):
        imported_files = read_appended(
            spark, path, "files", INPUT_TABLES["listing_files"]
        )
        archived_records = read_archive(spark, path).select(
            archive_file_name("site", "page_id"),
            to_json(struct(*LISTING_RECORD)),
            lit("new"),
        )
        yield imported_files.withColumn("origin", earlier_origin).union(
            archived_records
        )


def _parse_wrapped(json_text: Column, record_schema: str) -> Column:
    schema = (
        f"records array<struct<{record_schema}>>, complete boolean, unreadable string"
    )
    return from_json(json_text, schema, _STRICT_JSON_OPTIONS)


def split_file_names(files: DataFrame) -> DataFrame:
    """Add ``site`` and ``page_id`` by splitting ``file_name`` at its last underscore."""
    site, page_id = (
        regexp_extract("file_name", r"(?s)(.*)_(.*)\.json", group) for group in (1, 2)
    )
    return files.withColumns({"site": site, "page_id": page_id})


def listing_records(files: DataFrame) -> DataFrame:
    """Parse files into typed rows, dropping any that are not exactly one complete JSON object."""
    # Spark stops parsing after the first JSON value. Wrapping the body in an array that ends with
    # a sentinel record detects both trailing content and a body that closes the array early.
    sentinel = uuid.uuid4().hex
    suffix = f', {{"url": "{sentinel}"}}], "complete": true}}'
    wrapped = concat(lit('{"records": ['), "body", lit(suffix))
    typed = _parse_wrapped(wrapped, _RECORD_SCHEMA)
    # Spark reports both type mismatches and malformed JSON as corrupt records. Reparse those few
    # rows with a looser schema to distinguish the two.
    untyped = _parse_wrapped(col("typed.unreadable"), "html string")
    parsed = (
        repartition_for_parsing(files)
        .select("file_name", typed.alias("typed"))
        .withColumn("untyped", untyped)
    )
    return (
        split_file_names(prevent_filter_pushdown(parsed))
        .filter(
            "typed.complete AND size(typed.records) = 2 AND untyped.unreadable IS NULL"
        )
        .filter(get("typed.records", 1)["url"] == sentinel)
        .withColumn("record", get("typed.records", 0))
        .filter("record IS NOT NULL")
        .withColumn("saved_at", parse_day_first("record.timestamp"))
        .selectExpr(
            "file_name",
            "site",
            "page_id",
            "record.url",
            "record.base_url",
            "record.seed_url",
            "saved_at",
            "array_size(record.html) AS n_documents",
            "aggregate(record.html, 0L, (n, text) -> n + nvl(octet_length(text), 0)) AS html_bytes",
            "record.html",
        )
    )


def append_listings(
    archive: str,
    saved: DataFrame,
    with_html: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
    label: str = "",
    gather: bool = True,
    compress: bool = True,
) -> Release:
    """Append listings and any ``reports`` to an archive directory as a single release.

    ``saved`` holds the listings' source links for the index; ``with_html`` adds their page HTML.
    If ``gather`` is false, index rows from earlier releases are never read for compaction.
    ``compress`` gzips the JSON Lines; an archive may mix compressed and uncompressed releases.
    """
    records = with_html.withColumns(
        {"base_url": col("host"), "timestamp": format_day_first("fetched_at")}
    )
    tables = {
        "listings": records.select("site", *LISTING_RECORD),
        "index": saved.select("site", "page_id", "fetch_id", "url", "seed_url"),
    }
    tables.update(reports or {})
    compact_index = _INDEX.gathered if gather else None
    layout = _COMPRESSED_RECORD_LAYOUT if compress else _RECORD_LAYOUT
    return publish(archive, tables, {"listings": layout}, label, compact_index)


def append_files(archive: str, files: DataFrame) -> Release:
    """Append listing files to an archive directory unchanged, including corrupt ones."""
    index = split_file_names(files).select("site", "page_id")
    tables = {"files": files.select("file_name", "body"), "index": index}
    return publish(archive, tables, {"files": _FILE_LAYOUT}, derived=_INDEX.gathered)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all records in an archive directory, including the ``site`` partition column."""
    return read_appended(
        spark, archive, "listings", f"{_RECORD_SCHEMA}, site string", _RECORD_LAYOUT
    )


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archive index, which maps each listing to its source fetch and link."""
    return _INDEX.read(spark, archive)


def read_indexed_names(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ``file_name`` of each indexed listing. Names are unique within an archive."""
    file_name = archive_file_name("site", "page_id").alias("file_name")
    return read_index(spark, archive).select(file_name)


def read_names_added_by(spark: SparkSession, releases: Sequence[Release]) -> DataFrame:
    """Return the ``file_name`` of each listing added by the given releases."""
    paths = [release.table_path(_INDEX.name) for release in releases]
    index = spark.read.schema(_INDEX.schema).parquet(*paths)
    return index.select(archive_file_name("site", "page_id").alias("file_name"))


def archived_names(
    spark: SparkSession, archive: str, listing_files: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``file_name`` values in an archive and any given ``listing_files``."""
    names = read_indexed_names(spark, archive)
    return (
        names.union(listing_files.select("file_name")).distinct()
        if listing_files
        else names
    )


def read_archived_names(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the distinct ``file_name`` values across ``paths`` without reading listing bodies."""
    indexed_names = [
        read_indexed_names(spark, path)
        for path in _as_path_list(paths)
        if not is_table(path)
    ]
    standalone_files = filter(
        None, (_read_standalone_files(spark, path) for path in _as_path_list(paths))
    )
    return union_all(
        [*indexed_names, *(files.select("file_name") for files in standalone_files)]
    ).distinct()
