"""Encode points as two-dimensional, big-endian well-known binary (WKB)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The byte-order flag followed by the Point geometry type code.
_POINT_HEADER = "X'0000000001'"


def _encode_double_sql(value: str) -> str:
    """Build SQL that encodes a finite double as eight IEEE 754 bytes.

    Scaling by powers of two is exact, so the significand loses no precision. Its leading 1 bit
    carries into the exponent field, which is why the bias is 1022 rather than 1023.
    """
    rounded_log2 = f"rint(log2(abs({value})))"
    exponent = (
        f"greatest({rounded_log2} - int(abs({value}) < pow(2, {rounded_log2})), -1022)"
    )
    significand = f"bigint(abs({value}) / pow(2, {exponent}) * {2**52})"
    sign = f"int({value} < 0 OR ({value} = 0 AND pow({value}, -1) < 0))"
    bits = f"shiftleft(2048 * {sign} + bigint({exponent}) + 1022, 52) + {significand}"
    return f"unhex(lpad(hex({bits}), 16, '0'))"


def point_wkb(point: str) -> Column:
    """Encode a ``struct<x, y>`` as a 21-byte WKB point; null if its coordinates are missing."""
    return expr(
        " || ".join(
            [_POINT_HEADER, *(_encode_double_sql(f"{point}.{axis}") for axis in "xy")]
        )
    )
