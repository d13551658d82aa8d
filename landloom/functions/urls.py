"""Canonicalize URLs and extract hosts, page numbers and listing ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract


def url_host(url: str) -> Column:
    """Extract the host (third ``/``-separated part), preserving port and case; empty if missing."""
    return expr(f"split_part({url}, '/', 3)")


def page_number(url: str) -> Column:
    """Extract the first numeric ``page=`` or ``seite=`` value, or -1 if there is none."""
    digits = regexp_extract(expr(url), r"(?:page|seite)=(\d{1,9})", 1)
    return coalesce(digits.try_cast("int"), lit(-1))


def canonical_url(href: str, host: str) -> Column:
    """Resolve a link against ``host`` and drop its query string.

    Links that contain the host or start with ``http`` are treated as absolute.
    """
    return expr(f"""substring_index(
            IF(contains({href}, {host}) OR startswith({href}, 'http'),
               {href},
               'https://' || replace({host} || '/' || {href}, '//', '/')),
            '?', 1)""")


def listing_id(url: str, pattern: str) -> Column:
    """Extract the id after the last ``/`` or ``-`` in the first regex match; null if no match."""
    return expr(f"""IF(regexp_like({url}, {pattern}),
            substring_index(substring_index(regexp_extract({url}, {pattern}, 0), '/', -1), '-', -1),
            NULL)""")


def archive_file_name(site: str, page_id: str) -> Column:
    """Build the archive file name for a listing."""
    return expr(f"{site} || '_' || {page_id} || '.json'")
