"""Universal Transverse Mercator (UTM) zones and pre-conversion coordinate validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# 8-degree latitude bands starting at 80 degrees south; the last extends to 84 degrees north.
BAND_LETTERS = "CDEFGHJKLMNPQRSTUVWX"

# Base EPSG codes for WGS 84 UTM in each hemisphere. Add the zone number to get the SRID.
NORTHERN_SRIDS, SOUTHERN_SRIDS = 32600, 32700


def validate_zone(zone: int) -> int:
    """Return ``zone``, or raise ``ValueError`` if it is not a valid UTM zone."""
    if zone not in range(1, 61):
        raise ValueError(f"a UTM zone is a whole number from 1 to 60, not {zone!r}")
    return int(zone)


def zone_srid(zone: int) -> int:
    """Return the WGS 84 EPSG code for a zone in the northern hemisphere."""
    return NORTHERN_SRIDS + validate_zone(zone)


def position_srid(lat: str, lon: str) -> Column:
    """Return the EPSG code for the zone and hemisphere of a valid position."""
    return when(col(lat) < 0, SOUTHERN_SRIDS).otherwise(NORTHERN_SRIDS) + zone_number(
        lat, lon
    )


def zone_number(lat: str, lon: str) -> Column:
    """Return the 6-degree zone of a valid position, with the Norway and Svalbard exceptions."""
    return expr(f"""CASE
            WHEN {lat} >= 72 AND {lon} BETWEEN 0 AND 42
                THEN 31 + 2 * (int({lon} > 9) + int({lon} > 21) + int({lon} > 33))
            WHEN {lat} >= 56 AND {lat} < 64 AND {lon} >= 3 AND {lon} < 12 THEN 32
            ELSE int(least(floor(({lon} + 180) / 6) + 1, 60))
        END""")


def zone_letter(lat: str) -> Column:
    """Return the band letter for a valid latitude."""
    return expr(f"substr('{BAND_LETTERS}', int(least(floor({lat} / 8) + 11, 20)), 1)")


def central_meridian(zone: str) -> Column:
    """Return the central meridian of a zone, in degrees."""
    return expr(f"6 * {zone} - 183")


def lat_lon_validation_error(lat: str = "lat", lon: str = "lon") -> Column:
    """Return ``'lat'`` or ``'lon'`` for the first value outside UTM coverage; null if valid."""
    return _first_failure(
        {"lat": f"{lat} BETWEEN -80 AND 84", "lon": f"abs({lon}) <= 180"}
    )


def grid_validation_error(strict: bool = True) -> Column:
    """Return the name of the first check that a grid point fails; null if it is valid.

    If ``strict`` is false, easting and northing may lie outside their zone.
    """
    has_letter = "coalesce(zone_letter, '') != ''"
    easting_check = (
        "easting >= 1e5 AND easting < 1e6" if strict else "abs(easting) < double('inf')"
    )
    northing_check = (
        "northing BETWEEN 0 AND 1e7" if strict else "abs(northing) < double('inf')"
    )
    return _first_failure(
        {
            "hemisphere": f"({has_letter}) = (northern IS NULL)",
            "easting": easting_check,
            "northing": northing_check,
            "zone_number": "zone_number BETWEEN 1 AND 60",
            "zone_letter": rf"NOT {has_letter} OR zone_letter RLIKE r'(?i)\A[{BAND_LETTERS}]\z'",
        }
    )


def _first_failure(checks: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'" for name, check in checks.items()
    )
    return expr(f"CASE {cases} END")
