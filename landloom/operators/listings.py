"""Extract facts from archived listing pages and enrich them with nearby map data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, flatten, get, lag, when

from landloom.functions import html
from landloom.functions.text import DECIMAL_PATTERN, to_number, trim_whitespace
from landloom.functions.utm import lat_lon_validation_error
from landloom.model import ELEMENT_KEY, Layers, MapTables, filter_by_kind
from landloom.operators.comparables import comparable_prices
from landloom.operators.maps.features import match_features
from landloom.operators.maps.reach import compute_reach_by_rides
from landloom.operators.quantiles import exact_quantiles
from landloom.operators.spatial import containment, proximity
from landloom.operators.spatial.projection import project
from landloom.runtime import prevent_filter_pushdown, materialize

WALKING_RADIUS_M = 500.0
DISTRICT_KEY = "boundary"

# Maps the headers of a listing's facts table to output column names.
HEADER_TO_COLUMN = {
    "Price": "price",
    "Area": "area",
    "Rooms": "rooms",
    "Latitude": "lat",
    "Longitude": "lon",
}


def extract_listing_facts(records: DataFrame) -> DataFrame:
    """Parse price, area, rooms and coordinates from the first record of each main document's table.

    A cell that is missing or not a plain decimal number yields null.
    """
    fact_columns = (
        to_number(trim_whitespace(col("cells")[header]), DECIMAL_PATTERN).alias(name)
        for header, name in HEADER_TO_COLUMN.items()
    )
    first_row = get(html.extract_table_body("markup"), 0)
    return (
        records.withColumn("markup", html.extract_first_table(get("html", 0)))
        .withColumns(
            {"header": html.extract_table_header("markup"), "texts": first_row}
        )
        .withColumn("cells", html.build_table_record("header", "texts"))
        .select("file_name", "site", "page_id", "saved_at", *fact_columns)
    )


def _to_probes(facts: DataFrame, zone: int) -> DataFrame:
    positions = prevent_filter_pushdown(facts.select("file_name", "lat", "lon"))
    valid = positions.filter(lat_lon_validation_error().isNull())
    return project(valid, zone).selectExpr("file_name AS probe_id", "x", "y")


def find_nearest_stops(facts: DataFrame, stops: DataFrame, zone: int) -> DataFrame:
    """Return the nearest stop and its distance in metres for each listing with a valid position."""
    places = stops.withColumnRenamed("node_id", "place_id")
    nearest = proximity.find_nearest_place(_to_probes(facts, zone), places)
    return nearest.toDF("file_name", "stop_id", "distance_m")


def compute_transit_reach(
    facts: DataFrame,
    served_stops: DataFrame,
    zone: int,
    radius: float = WALKING_RADIUS_M,
) -> DataFrame:
    """Summarize the newly reachable stops and their distance per listing and number of rides."""
    reach = compute_reach_by_rides(_to_probes(facts, zone), served_stops, radius)
    return reach.withColumnRenamed("probe_id", "file_name")


def estimate_prices_from_comparables(facts: DataFrame, zone: int) -> DataFrame:
    """Estimate each listing's price from its nearest earlier listings.

    Only listings with a positive area and a valid position are included.
    """
    valid = prevent_filter_pushdown(facts).filter(
        lat_lon_validation_error().isNull() & (col("area") > 0)
    )
    return comparable_prices(project(valid, zone))


def extract_places(tables: MapTables, catalog: DataFrame) -> DataFrame:
    """Return ``node_id, tag_key, x, y`` for each loaded node and each of its feature keys."""
    features = filter_by_kind(match_features(tables.tags, catalog), "node")
    feature_keys = features.selectExpr("osm_id AS node_id", "tag_key").distinct()
    return feature_keys.join(tables.nodes, "node_id")


def summarize_nearby_places(
    facts: DataFrame, places: DataFrame, zone: int, radius: float = WALKING_RADIUS_M
) -> DataFrame:
    """Count the places within ``radius`` per listing and feature key.

    ``nearest_m`` is the distance in metres to the nearest one.
    """
    typed_places = places.selectExpr("node_id AS place_id", "tag_key AS kind", "x", "y")
    counts = proximity.count_places_within(
        _to_probes(facts, zone), typed_places, radius
    )
    return counts.toDF("file_name", "tag_key", "n_places", "nearest_m")


def compute_shape_distances(facts: DataFrame, layers: Layers, zone: int) -> DataFrame:
    """Return the nearest line or polygon and its distance in metres per listing and feature key.

    The distance is 0 inside a polygon. Inside a hole, it is measured to the hole's boundary.
    """
    probes = materialize(_to_probes(facts, zone), "probes")
    key_exprs = ["tag_key AS kind", f"struct({', '.join(ELEMENT_KEY)}) AS owner"]
    polygons = materialize(
        layers.polygons.selectExpr(*key_exprs, "geometry"), "polygons"
    )
    rings = polygons.withColumn("geometry", flatten("geometry"))
    segments = (
        prevent_filter_pushdown(
            layers.lines.selectExpr(*key_exprs, "geometry").union(rings)
        )
        .selectExpr("kind", "owner", "explode(geometry) AS line")
        .selectExpr(
            "kind",
            "owner",
            "inline(arrays_zip(line, slice(line, 2, size(line)))) (a, b)",
        )
        .filter("b IS NOT NULL")
    )
    contained = containment.points_in_polygons(
        probes.toDF("point_id", "x", "y"), polygons, ["kind", "owner"]
    )
    return (
        proximity.find_nearest_segments(probes, segments)
        .union(contained.selectExpr("point_id", "kind", "0d", "owner"))
        .groupBy(col("probe_id").alias("file_name"), col("kind").alias("tag_key"))
        .agg(expr("min(struct(distance AS distance_m, owner)) AS hit"))
        .select("file_name", "tag_key", "hit.distance_m", "hit.owner.*")
    )


def compute_district_price_quartiles(
    facts: DataFrame, districts: DataFrame, tags: DataFrame, zone: int
) -> DataFrame:
    """Compute quartiles of listing price per unit area for each district, by month and for ``all``.

    ``districts`` holds elements with a ``geometry``, and ``tags`` provides their names.
    ``month_ratio`` is the median divided by that of the previous calendar month.
    """
    priced = materialize(
        prevent_filter_pushdown(facts).filter("price > 0 AND area > 0"), "priced"
    )
    points = _to_probes(priced, zone).toDF("point_id", "x", "y")
    month_sql = "trunc(date(saved_at), 'month')"
    # A null month marks the rollup over all months.
    periods_sql = (
        f"explode(IF(saved_at IS NULL, array(NULL), array(NULL, {month_sql}))) AS month"
    )
    rates = priced.selectExpr(
        "file_name AS point_id", "price / area AS rate", periods_sql
    )
    district_rates = containment.points_in_polygons(
        points, districts, ELEMENT_KEY
    ).join(rates, "point_id")
    probabilities = {"q1_rate": 0.25, "median_rate": 0.5, "q3_rate": 0.75}
    quartiles = exact_quantiles(
        district_rates, [*ELEMENT_KEY, "month"], "rate", "point_id", probabilities
    )

    names = (
        tags.filter("tag_key = 'name'")
        .groupBy(ELEMENT_KEY)
        .agg(F.min("tag_value").alias("name"))
    )
    month_window = Window.partitionBy(ELEMENT_KEY).orderBy("month")
    is_consecutive = add_months(lag("month").over(month_window), 1) == col("month")
    previous_median = when(is_consecutive, lag("median_rate").over(month_window))
    enriched = quartiles.withColumn("before", previous_median).join(
        names, ELEMENT_KEY, "left"
    )
    return enriched.selectExpr(
        *ELEMENT_KEY,
        "name",
        "coalesce(date_format(month, 'yyyy-MM'), 'all') AS period",
        "n AS n_listings",
        *probabilities,
        "try_divide(median_rate, before) AS month_ratio",
    )
