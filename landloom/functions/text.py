"""Whitespace trimming, strict number parsing and JSON size calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    expr,
    lit,
    ltrim,
    octet_length,
    regexp_substr,
    replace,
    to_json,
    when,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUMBER_PATTERN = r"\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"
DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def trim_document(html: str) -> Column:
    """Trim like :func:`trim_whitespace`, with a fast path for the common case of a trailing tag.

    Right-trimming makes Spark scan the entire string, so it is skipped where possible.
    """
    left_trimmed = ltrim(html, lit(WHITESPACE))
    return when(expr(f"endswith({html}, '>')"), left_trimmed).otherwise(
        trim_whitespace(html)
    )


def to_number(text: Column | str, pattern: str = NUMBER_PATTERN) -> Column:
    """Parse text as a double if it fully matches ``pattern``; otherwise return null.

    A plain cast would also accept ``NaN``, ``Infinity`` and Java's ``1d``.
    """
    return regexp_substr(text, lit(rf"\A{pattern}\z")).try_cast("double")


def json_escaped_length(text: Column) -> Column:
    """Return the byte length of non-null text as an ASCII-only JSON string, excluding quotes."""
    # Spark's JSON writer does not escape DEL, so substitute a control character that it escapes.
    escapable = replace(text, lit("\x7f"), lit("\x01"))
    serialized = to_json(
        array(escapable), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    return octet_length(serialized).cast("long") - len('[""]')
