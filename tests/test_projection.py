"""Test UTM conversion: reference points, zone boundaries, range validation and round trips."""

import random

import pytest

from landloom.functions import utm
from landloom.operators.spatial import projection
from tests.support import frame, plain

# Latitude, longitude, easting, northing, zone and band of well-known places.
UTM_REFERENCE_POINTS = [
    (50.77535, 6.08389, 294409, 5628898, 32, "U"),
    (40.71435, -74.00597, 583960, 4507523, 18, "T"),
    (-41.28646, 174.77624, 313784, 5427057, 60, "G"),
    (-33.92487, 18.42406, 261878, 6243186, 34, "H"),
    (-32.89018, -68.84405, 514586, 6360877, 19, "H"),
    (64.83778, -147.71639, 466013, 7190568, 6, "W"),
    (56.79680, -5.00601, 377486, 6296562, 30, "V"),
    (84.0, -5.00601, 476594, 9328501, 30, "X"),
]


def positions(spark, rows):
    return frame(spark, "lat double, lon double", rows)


def test_project_matches_reference_points(spark):
    projected_df = projection.with_zones(
        projection.project(positions(spark, (p[:2] for p in UTM_REFERENCE_POINTS)))
    )
    for actual, expected in zip(
        plain(projected_df.drop("central_lon")), UTM_REFERENCE_POINTS, strict=True
    ):
        assert actual == pytest.approx(expected, abs=0.5)
    [(_, _, x, y)] = plain(projection.project(positions(spark, [(51.2, 7.5)])))
    assert (x, y) == pytest.approx((395201.3103811303, 5673135.241182375), abs=1e-7)


@pytest.mark.parametrize("hemisphere", ["letter", "lower-case letter", "flag"])
def test_unproject_matches_reference_points(spark, hemisphere):
    def encode_hemisphere(lat, letter):
        return {"letter": (letter, None), "flag": ("", lat >= 0)}.get(
            hemisphere, (letter.lower(), None)
        )

    points_df = frame(
        spark,
        "grid_points",
        [(0, *p[2:5], *encode_hemisphere(p[0], p[5])) for p in UTM_REFERENCE_POINTS],
    )
    for actual, expected in zip(
        plain(projection.unproject(points_df).select("lat", "lon")),
        UTM_REFERENCE_POINTS,
    ):
        assert actual == pytest.approx(expected[:2], abs=5e-5)


def test_zone_assignment_at_irregular_zone_boundaries(spark):
    longitudes = [2.999999, 3, 6, 9, 11.999999, 12]
    zones_by_lat = {
        64: "31W 31W 32W 32W 32W 33W",
        **dict.fromkeys([56, 60, 63.999999], "31V 32V 32V 32V 32V 33V"),
        55.999999: "31U 31U 32U 32U 32U 33U",
    }
    expected = {
        (lat, lon): z
        for lat, zones in zones_by_lat.items()
        for lon, z in zip(longitudes, zones.split())
    }
    expected |= {(78, 9): "31X", (78, 9.1): "33X", (78, 42): "37X", (78, 42.1): "38X"}
    expected |= {(0, 180): "60N", (-80, -180): "1C", (84.1, 0): None, (0, None): None}
    zones_df = projection.with_zones(positions(spark, expected))
    labels = plain(zones_df.selectExpr("lat", "lon", "zone_number || zone_letter"))
    assert {(lat, lon): label for lat, lon, label in labels} == expected


def test_projection_round_trip(spark):
    rng = random.Random(5)
    coords = [(rng.uniform(-80, 84), rng.uniform(-180, 180)) for _ in range(2000)]
    projected_df = projection.with_zones(
        projection.project(positions(spark, coords))
    ).selectExpr(
        "x easting",
        "y northing",
        "zone_number",
        "zone_letter",
        "boolean(NULL) northern",
    )
    for actual, expected in zip(
        plain(projection.unproject(projected_df).select("lat", "lon")), coords
    ):
        assert actual == pytest.approx(expected, abs=1e-6)


def test_lat_lon_range_validation(spark):
    expected = {(lat, 0): "lat" for lat in (-100, -80.1, 84.1, None, float("inf"))}
    expected |= {(0, lon): "lon" for lon in (-300, -180.1, 180.1, None)} | {
        (100, 300): "lat"
    }
    expected |= {
        (lat / 10, lon): None for lat in range(-800, 841) for lon in (-180, 180)
    }
    validated_df = positions(spark, expected).withColumn(
        "reason", utm.lat_lon_validation_error()
    )
    assert {(lat, lon): reason for lat, lon, reason in plain(validated_df)} == expected


def test_non_strict_validation_accepts_coordinates_outside_zone(spark):
    rows = [(0, x, -1.0, 32, "U", None) for x in (5e4, None, float("nan"))]
    points_df = frame(spark, "grid_points", rows)
    reasons_df = points_df.select(
        utm.grid_validation_error().alias("strict"),
        utm.grid_validation_error(strict=False),
    )
    assert plain(reasons_df) == (
        ("easting", None),
        ("easting", "easting"),
        ("easting", "easting"),
    )


@pytest.mark.parametrize("zone", [0, 61, 33.5, "33"])
def test_project_rejects_invalid_zone(spark, zone):
    with pytest.raises(ValueError, match="1 to 60"):
        projection.project(positions(spark, []), zone)
