"""Conversion between degrees and UTM metres, as generated JVM code.

The series and their symbols are those of J. P. Snyder, *Map Projections: A Working Manual*
(USGS Professional Paper 1395), chapter 8.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, expr, lit, radians, when

from landloom.functions import utm

# The WGS 84 ellipsoid (radius in metres, squared eccentricity) and the constants of the UTM grid.
EQUATORIAL_RADIUS = 6378137.0
E2 = 0.00669438
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000
FALSE_NORTHING_SOUTH = 10_000_000

_SECOND_E2 = f"{E2 / (1 - E2)!r}d"
_E1 = (1 - math.sqrt(1 - E2)) / (1 + math.sqrt(1 - E2))

# Equation 3-21: the meridian arc, in radii, is a multiple of the latitude plus sines of 2, 4 and
# 6 times the latitude. Equation 3-26 inverts it.
_ARC_PER_RADIAN = 1 - E2 / 4 - 3 * E2**2 / 64 - 5 * E2**3 / 256
_ARC_SINE_COEFFICIENTS = (
    -(3 * E2 / 8 + 3 * E2**2 / 32 + 45 * E2**3 / 1024),
    15 * E2**2 / 256 + 45 * E2**3 / 1024,
    -35 * E2**3 / 3072,
)
_FOOTPOINT_SINE_COEFFICIENTS = (
    3 * _E1 / 2 - 27 * _E1**3 / 32,
    21 * _E1**2 / 16 - 55 * _E1**4 / 32,
    151 * _E1**3 / 96,
    1097 * _E1**4 / 512,
)


class ValidationResult(NamedTuple):
    """Rows that passed a check, and the others with their ``reason``."""

    valid: DataFrame
    rejected: DataFrame


def split_valid(
    rows: DataFrame, problem: Column, fail_on_invalid: bool = False
) -> ValidationResult:
    """Split rows by a problem column such as ``utm.degrees_problem`` or ``utm.grid_problem``."""
    checked = rows.withColumn("reason", problem)
    rejected = checked.filter("reason IS NOT NULL")
    if fail_on_invalid and (example := rejected.first()):
        raise ValueError(f"invalid coordinates: {example.asDict()}")
    return ValidationResult(checked.filter("reason IS NULL").drop("reason"), rejected)


def with_zones(points: DataFrame) -> DataFrame:
    """Add ``zone_number, zone_letter, central_lon``; null where ``lat, lon`` is not valid."""
    valid = utm.lat_lon_validation_error().isNull()
    return points.withColumns(
        {
            "zone_number": when(valid, utm.zone_number("lat", "lon")),
            "zone_letter": when(valid, utm.zone_letter("lat")),
        }
    ).withColumn("central_lon", utm.central_meridian("zone_number"))


def project(
    points: DataFrame, zone: int | None = None, only: Column | None = None
) -> DataFrame:
    """Add ``x, y`` for ``lat, lon``, in each point's own zone or in the forced ``zone``.

    They are null where ``only`` does not hold; by default, where the position is not valid.
    """
    zone_number = (
        utm.zone_number("lat", "lon") if zone is None else lit(utm.validate_zone(zone))
    )
    wanted = utm.lat_lon_validation_error().isNull() if only is None else only
    return _project(points, zone_number, "lat < 0", wanted)


def project_by_srid(points: DataFrame) -> DataFrame:
    """Add ``x, y`` for valid ``lat, lon``, in the zone and hemisphere of each row's ``srid``."""
    return _project(
        points, col("srid") % 100, f"srid > {utm.SOUTHERN_SRIDS}", lit(True)
    )


def _project(
    points: DataFrame, zone_number: Column, is_southern: str, wanted: Column
) -> DataFrame:
    east = _even_series_sql(
        "_A",
        "1",
        "(1 - _T + _C) / 6",
        f"(5 + _T * (_T - 18) + 72 * _C - 58 * {_SECOND_E2}) / 120",
    )
    north = _even_series_sql(
        "_A",
        "0",
        "0.5d",
        "(5 - _T + _C * (9 + 4 * _C)) / 24",
        f"(61 + _T * (_T - 58) + 600 * _C - 330 * {_SECOND_E2}) / 720",
    )
    arc = f"{EQUATORIAL_RADIUS}d * ({_ARC_PER_RADIAN!r}d * _phi + {_sine_series_sql('_phi', _ARC_SINE_COEFFICIENTS)})"
    return _derive_columns(
        points,
        {"_phi": when(wanted, radians("lat")), "_zone": zone_number},
        {
            **_compute_curvature_terms("_phi"),
            "_A": cos("_phi") * radians(col("lon") - utm.central_meridian("_zone")),
        },
        {
            "x": expr(f"{FALSE_EASTING} + {SCALE_FACTOR}d * _N * _A * {east}"),
            "y": expr(f"""IF({is_southern}, {FALSE_NORTHING_SOUTH}, 0)
                    + {SCALE_FACTOR}d * ({arc} + _N * tan(_phi) * {north})"""),
        },
    )


def unproject(grid_points: DataFrame) -> DataFrame:
    """Add ``is_northern, lat, lon`` to valid grid points. Longitudes are not wrapped."""
    north = _even_series_sql(
        "_D",
        "0",
        "0.5d",
        f"-(5 + 3 * _T + _C * (10 - 4 * _C) - 9 * {_SECOND_E2}) / 24",
        f"(61 + _T * (90 + 45 * _T) + _C * (298 - 3 * _C) - 252 * {_SECOND_E2}) / 720",
    )
    east = _even_series_sql(
        "_D",
        "1",
        "-(1 + 2 * _T + _C) / 6",
        f"(5 - _C * (2 + 3 * _C) + _T * (28 + 24 * _T) + 8 * {_SECOND_E2}) / 120",
    )
    from_equator = f"northing - IF(is_northern, 0, {FALSE_NORTHING_SOUTH})"
    radius_ratio = f"(1 - {E2}d * sin(_phi) * sin(_phi)) / {1 - E2!r}d"
    hemisphere = expr("coalesce(nullif(zone_letter, '') RLIKE '[N-Xn-x]', northern)")
    return _derive_columns(
        grid_points.withColumn("is_northern", hemisphere),
        {
            "_mu": expr(
                f"({from_equator}) / {SCALE_FACTOR * EQUATORIAL_RADIUS * _ARC_PER_RADIAN!r}d"
            )
        },
        {
            "_phi": expr(
                f"_mu + {_sine_series_sql('_mu', _FOOTPOINT_SINE_COEFFICIENTS)}"
            )
        },
        _compute_curvature_terms("_phi"),
        {"_D": expr(f"(easting - {FALSE_EASTING}) / (_N * {SCALE_FACTOR}d)")},
        {
            "lat": expr(f"degrees(_phi - tan(_phi) * {radius_ratio} * {north})"),
            "lon": expr(f"degrees(_D * {east} / cos(_phi))")
            + utm.central_meridian("zone_number"),
        },
    )


def reproject(grid_points: DataFrame, zone: int) -> DataFrame:
    """Keep the valid grid points in and next to ``zone``, and add their ``x, y`` in it."""
    nearby = grid_points.filter(f"abs(zone_number - {utm.validate_zone(zone)}) <= 1")
    return project(
        unproject(nearby), zone, only=expr("lat BETWEEN -80 AND 84")
    ).withColumns(
        {
            "x": expr(f"IF(zone_number = {zone}, easting, x)"),
            "y": expr(f"IF(zone_number = {zone}, northing, y)"),
        }
    )


def _compute_curvature_terms(latitude: str) -> dict[str, Column]:
    """Snyder's N, T and C: the curvature of the ellipsoid at a latitude."""
    return {
        "_N": expr(
            f"{EQUATORIAL_RADIUS}d / sqrt(1 - {E2}d * sin({latitude}) * sin({latitude}))"
        ),
        "_T": expr(f"tan({latitude}) * tan({latitude})"),
        "_C": expr(f"{_SECOND_E2} * cos({latitude}) * cos({latitude})"),
    }


def _sine_series_sql(angle: str, factors: tuple[float, ...]) -> str:
    terms = (
        f"{factor!r}d * sin({2 * n} * {angle})" for n, factor in enumerate(factors, 1)
    )
    return " + ".join(terms)


def _even_series_sql(value: str, first: str, *rest: str) -> str:
    """SQL for ``first + rest[0] * value^2 + rest[1] * value^4 + ...``."""
    return (
        f"({first} + {value} * {value} * {_even_series_sql(value, *rest)})"
        if rest
        else f"({first})"
    )


def _derive_columns(rows: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Add the columns of each step in turn and keep only those of the last."""
    for step in steps:
        rows = rows.withColumns(step)
    return rows.drop(*(name for step in steps[:-1] for name in step))
