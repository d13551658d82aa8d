"""Read OpenStreetMap XML downloads and parse them into one typed row per element.

Documents are parsed with the standard library inside Arrow tasks. Spark's built-in XML support
cannot detect a corrupt download: its file reader returns partial rows from a truncated file, and
``from_xml`` accepts a second root and matches element names case-insensitively.

Small documents are parsed in a single pass. Large ones are read twice in chunks, first to check
well-formedness and then to extract elements, so a task needs little memory beyond the document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from landloom.functions.text import to_number
from landloom.model import ELEMENT_KINDS
from landloom.runtime import repartition_for_parsing, with_settings
from landloom.sources.files import create_file_stream_reader, read_files, stream_files
from landloom.sources.schemas import MEMBERS
from landloom.sources.tables import (
    FILES_PER_BATCH,
    is_table,
    read_parquet,
    stream_parquet,
)

_XML_EXTENSIONS = (".xml", ".osm")
_CHUNK_BYTES = 1 << 16
_SMALL_DOCUMENT_BYTES = 1 << 20

# Flush a batch once its combined count of elements, tags, node refs and members reaches this limit.
_RECORDS_PER_BATCH = 20_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20


def _string_struct_list_type(*field_names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in field_names]))


_PARSED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "well_formed": pa.bool_(),
        "n_bytes": pa.int64(),
        "osm_element": pa.string(),
        "seq": pa.int32(),
        "id": pa.string(),
        "lat": pa.string(),
        "lon": pa.string(),
        "tags": _string_struct_list_type("k", "v"),
        "nds": _string_struct_list_type("ref"),
        "members": _string_struct_list_type("type", "ref", "role"),
    }
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id, fetched_at, xml`` from a directory of XML files or from a Parquet table.

    A file named like ``17.xml`` uses that number as its id; other files use a hash of their path.
    The file's modification time, in UTC, is used as the download time.
    """
    if is_table(path):
        return read_parquet(spark, path, "map_files")
    return _as_documents(read_files(spark, path, _XML_EXTENSIONS))


def stream_documents(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream documents as files arrive; the streaming equivalent of :func:`read_documents`."""
    if is_table(path):
        return stream_parquet(spark, path, "map_files", files_per_batch)
    return _as_documents(stream_files(spark, path, _XML_EXTENSIONS, files_per_batch))


def raw_files_of_batch(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Return the ``file_id`` of each raw file in a :func:`stream_documents` batch, even if empty."""
    files = create_file_stream_reader(spark, checkpoint, batch_id).where(
        r"path RLIKE r'\.(xml|osm)$'"
    )
    placeholder_df = files.selectExpr(
        "path", "timestamp(NULL) AS modificationTime", "NULL AS content"
    )
    return _as_documents(placeholder_df).select("file_id")


def _as_documents(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        r"""coalesce(try_cast(regexp_extract(path, r'/(\d+)\.\w+$') AS bigint), xxhash64(path))
            AS file_id""",
        """timestamp_ntz'1970-01-01' + unix_millis(modificationTime) * INTERVAL '0.001' SECOND
            AS fetched_at""",
        "content AS xml",
    )


def parse_documents(
    documents: DataFrame, kinds: Sequence[str] = ELEMENT_KINDS
) -> DataFrame:
    """Parse each document into a status row and one row per top-level element of ``kinds``.

    The status row has a null ``osm_element`` and reports ``well_formed`` and ``n_bytes``; a
    malformed document has no other rows. ``seq`` is the 1-based position per file and kind.
    Non-numeric ids, references and coordinates become null; arrays are never null.
    A namespace that an element shares with the root is ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An output batch never spans input batches, which bounds its size even with long strings.
        for batch in batches:
            rows = (
                row
                for fields in zip(*batch.columns)
                for row in _parse_document_rows(kinds, *fields)
            )
            for row_batch in _batch_rows(rows):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(row_batch, pa.struct(_PARSED_SCHEMA))
                )

    input_df = documents.selectExpr(
        "xml", "file_id", "fetched_at", "octet_length(xml) AS n_bytes"
    )
    return (
        repartition_for_parsing(input_df)
        .mapInArrow(
            parse_batches, from_arrow_schema(_PARSED_SCHEMA, prefer_timestamp_ntz=True)
        )
        .withColumns({"lat": to_number("lat"), "lon": to_number("lon")})
        .selectExpr(
            "* EXCEPT (id, nds, members)",
            "try_cast(id AS bigint) AS osm_id",
            "try_cast(nds.ref AS array<bigint>) AS refs",
            f"try_cast(members AS {MEMBERS}) AS members",
        )
    )


def limit_arrow_batch_size(documents: DataFrame) -> AbstractContextManager:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each Python worker holds several copies of a batch, so Spark's 64 MB default is too large.
    """
    spark = documents.sparkSession
    has_limit = spark.conf.get(_ARROW_BATCH_SETTING, None) is not None
    return with_settings(
        spark, {} if has_limit else {_ARROW_BATCH_SETTING: _ARROW_BATCH_BYTES}
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_records = [], 0
    for row in rows:
        batch.append(row)
        tags, nds, members = row[-3:]
        n_records += 1 + len(tags) + len(nds) + len(members)
        if n_records >= _RECORDS_PER_BATCH:
            yield batch
            batch, n_records = [], 0
    if batch:
        yield batch


def _iter_chunks(data: memoryview) -> Iterator[memoryview]:
    return (
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    )


def _parse_if_well_formed(
    data: memoryview, encoding: str | None
) -> Iterable[tuple] | None:
    """Return the elements from :func:`_iter_top_level_elements`, or ``None`` for malformed XML."""
    try:
        if len(data) <= _SMALL_DOCUMENT_BYTES:
            return list(_iter_top_level_elements(data, encoding))
        parser = ElementTree.XMLParser(target=object(), encoding=encoding)
        for chunk in _iter_chunks(data):
            parser.feed(chunk)
        parser.close()
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    return _iter_top_level_elements(data, encoding)


def _iter_top_level_elements(
    data: memoryview, encoding: str | None
) -> Iterator[tuple[str, Element]]:
    """Yield ``(name, element)`` for each child of the root, removing it from the tree."""
    builder = ElementTree.TreeBuilder()
    wrapper = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder, encoding=encoding)

    def drain_completed(n_open: int) -> Iterator[tuple[str, Element]]:
        for root in wrapper:
            namespace, completed = (
                root.tag[: root.tag.rfind("}") + 1],
                root[: len(root) - n_open],
            )
            del root[: len(completed)]
            yield from (
                (element.tag.removeprefix(namespace), element) for element in completed
            )

    for chunk in _iter_chunks(data):
        parser.feed(chunk)
        yield from drain_completed(n_open=1)
    parser.close()
    yield from drain_completed(n_open=0)


def _parse_document_rows(
    kinds: Sequence[str], xml: pa.Scalar, *metadata: pa.Scalar
) -> Iterator[tuple]:
    file_id, fetched_at, n_bytes = (field.as_py() for field in metadata)
    data = memoryview(xml.as_buffer() or b"")
    # String columns are already decoded, so ignore the encoding the document declares.
    encoding = "utf-8" if xml.type in (pa.string(), pa.large_string()) else None
    elements = _parse_if_well_formed(data, encoding)
    well_formed = elements is not None
    yield file_id, fetched_at, well_formed, n_bytes, None, None, None, None, None, [], [], []
    counters = {kind: itertools.count(1) for kind in kinds}
    for kind, element in elements or ():
        if kind in counters:
            namespace = element.tag.removesuffix(kind)
            include_child = {
                "tag": True,
                "nd": kind == "way",
                "member": kind == "relation",
            }
            child_lists = (
                (
                    [child.attrib for child in element.findall(namespace + name)]
                    if include
                    else []
                )
                for name, include in include_child.items()
            )
            attributes = map(element.get, ("id", "lat", "lon"))
            yield file_id, fetched_at, True, None, kind, next(
                counters[kind]
            ), *attributes, *child_lists
