"""Encode lines and polygons as two-dimensional, big-endian well-known binary (WKB).

Spark has no built-in function to get the bytes of a double. The arithmetic workaround for points
is slow inside array lambdas, which are interpreted, so whole Arrow batches are encoded instead.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.runtime import arrow_batch_udf

# WKB geometry type codes.
_LINE_STRING = 2
_POLYGON = 3
_MULTI_LINE_STRING = 5
_MULTI_POLYGON = 6


def _pack_columns(columns: list[pa.Array], dtype: str) -> pa.Array:
    values = np.column_stack([column.fill_null(0) for column in columns]).astype(dtype)
    row_type = pa.binary(values.itemsize * len(columns))
    return pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values)]
    ).cast("binary")


def _prepend_type_header(type_code: int, payloads: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(struct.pack(">BI", 0, type_code), payloads, b"")


def _encode_lists(lists: pa.ListArray, encoded_items: pa.Array) -> pa.Array:
    sizes = lists.value_lengths().fill_null(0)
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], encoded_items), b""
    )
    return pc.binary_join_element_wise(_pack_columns([sizes], ">u4"), payloads, b"")


def _encode_vertices(lines: pa.ListArray) -> pa.Array:
    return _encode_lists(lines, _pack_columns(lines.flatten().flatten(), ">f8"))


@arrow_batch_udf("binary")
def multi_line_wkb(rows: pa.Array) -> pa.Array:
    """Encode each row as a WKB MultiLineString."""
    parts = _prepend_type_header(_LINE_STRING, _encode_vertices(rows.flatten()))
    return _prepend_type_header(_MULTI_LINE_STRING, _encode_lists(rows, parts))


@arrow_batch_udf("binary")
def multi_polygon_wkb(rows: pa.Array) -> pa.Array:
    """Encode each row as a WKB MultiPolygon."""
    polygons = rows.flatten()
    parts = _prepend_type_header(
        _POLYGON, _encode_lists(polygons, _encode_vertices(polygons.flatten()))
    )
    return _prepend_type_header(_MULTI_POLYGON, _encode_lists(rows, parts))
