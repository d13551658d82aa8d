"""Helpers for crawl timestamps, which are wall-clock times independent of the session time zone.

``date_format`` and ``date_trunc`` convert through the session time zone and shift times that fall
in a daylight saving time (DST) gap, so these functions work on the date and time fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_replace, regexp_substr


def format_day_first(ts: str) -> Column:
    """Format a timestamp like ``24.03.2024 19:05:03``, dropping fractional seconds."""
    iso = expr(f"CAST({ts} AS string)")
    return regexp_replace(iso, r"\A(\d+)-(\d\d)-(\d\d) (.{8}).*", "$3.$2.$1 $4")


def parse_day_first(text: Column | str) -> Column:
    """Parse the output of :func:`format_day_first`; null for other formats and invalid dates."""
    pattern = r"\A(\d\d)\.(\d\d)\.(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"
    iso = regexp_replace(regexp_substr(text, lit(pattern)), pattern, "$3-$2-$1 $4")
    return iso.try_cast("timestamp_ntz")


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(to_date({ts}) AS timestamp_ntz) + make_dt_interval(0, hour({ts}))"
    )


def to_utc_instant(ts: str) -> Column:
    """Interpret a wall-clock time as a UTC instant, since watermarks reject ``timestamp_ntz``."""
    epoch_seconds = f"CAST({ts} - timestamp_ntz'1970-01-01' AS decimal(19, 6))"
    return expr(f"timestamp_seconds({epoch_seconds})")


def format_duration(seconds: str) -> Column:
    """Write seconds like ``01:01:01.5000``.

    Hours are unbounded. Seconds are rounded after the split, so they can read ``60.0000``.
    """
    micros = f"try_cast(round(({seconds}) * 1000000) AS bigint)"
    ticks = f"(pmod({micros}, 60000000) + 50) DIV 100"
    return expr(f"""IF({micros} IS NULL, NULL, format_string('%02d:%02d:%02d.%04d',
            floor({micros} / 3600000000), pmod({micros}, 3600000000) DIV 60000000,
            ({ticks}) DIV 10000, ({ticks}) % 10000))""")
