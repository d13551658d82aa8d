"""Scalar implementation of the transverse Mercator series from USGS Professional Paper 1395."""

from math import cos, degrees, radians, sin, sqrt, tan

A, ES, K = 6378137, 0.00669438, 0.9996
EPS = ES / (1 - ES)


def is_in_utm_range(lat, lon):
    return None not in (lat, lon) and -80 <= lat <= 84 and -180 <= lon <= 180


def _projection_terms(phi):
    return A / sqrt(1 - ES * sin(phi) ** 2), tan(phi) ** 2, EPS * cos(phi) ** 2


def to_metres(lat, lon, zone=33):
    phi = radians(lat)
    n, t, c = _projection_terms(phi)
    a = radians(lon + 183 - 6 * zone) * cos(phi)
    arc = (1 - ES / 4 - 3 * ES**2 / 64 - 5 * ES**3 / 256) * phi
    arc -= (3 * ES / 8 + 3 * ES**2 / 32 + 45 * ES**3 / 1024) * sin(2 * phi)
    arc += (15 * ES**2 / 256 + 45 * ES**3 / 1024) * sin(
        4 * phi
    ) - 35 * ES**3 / 3072 * sin(6 * phi)
    x = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t**2 + 72 * c - 58 * EPS) * a**5 / 120
    )
    y = a**2 / 2 + (5 - t + 9 * c + 4 * c**2) * a**4 / 24
    y += (61 - 58 * t + t**2 + 600 * c - 330 * EPS) * a**6 / 720
    return 5e5 + K * n * x, 1e7 * (lat < 0) + K * (A * arc + n * tan(phi) * y)


def to_degrees(x, y, zone, northern):
    e = (1 - sqrt(1 - ES)) / (1 + sqrt(1 - ES))
    mu = (
        (y - 1e7 * (not northern))
        / K
        / A
        / (1 - ES / 4 - 3 * ES**2 / 64 - 5 * ES**3 / 256)
    )
    phi = (
        mu + (3 * e / 2 - 27 * e**3 / 32) * sin(2 * mu) + 151 * e**3 / 96 * sin(6 * mu)
    )
    phi += (21 * e**2 / 16 - 55 * e**4 / 32) * sin(
        4 * mu
    ) + 1097 * e**4 / 512 * sin(8 * mu)
    n, t, c = _projection_terms(phi)
    r = A * (1 - ES) / (1 - ES * sin(phi) ** 2) ** 1.5
    d = (x - 5e5) / n / K
    lat_series = d**2 / 2 - (5 + 3 * t + 10 * c - 4 * c**2 - 9 * EPS) * d**4 / 24
    lat_series += (
        (61 + 90 * t + 298 * c + 45 * t**2 - 252 * EPS - 3 * c**2) * d**6 / 720
    )
    lon_series = d - (1 + 2 * t + c) * d**3 / 6
    lon_series += (5 - 2 * c + 28 * t - 3 * c**2 + 8 * EPS + 24 * t**2) * d**5 / 120
    return degrees(phi - n * tan(phi) / r * lat_series), 6 * zone - 183 + degrees(
        lon_series / cos(phi)
    )
