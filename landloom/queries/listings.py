"""Queries for archived listings, their extracted attributes, and map-based enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.model import DEFAULT_ZONE
from landloom.operators import listings
from landloom.operators.maps import layers
from landloom.operators.maps.transport import route_stops, get_transit_stops
from landloom.plans.crawl import convert_listing_files
from landloom.plans.prices import crawl_to_prices, train_price_model
from landloom.queries.inputs import (
    read_crawl_tables,
    listing_files,
    read_map_and_catalog,
)
from landloom.runtime import new_scratch_path
from landloom.sources.archive import listing_records


def read_listing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate listing files into one table and summarize each file, including corrupt ones."""
    output_path = new_scratch_path(spark, "listings")
    return convert_listing_files(listing_files(spark, data_dir), output_path).read(
        "files"
    )


def listing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price, floor area, room count and location of each archived listing."""
    return listings.extract_listing_facts(
        listing_records(listing_files(spark, data_dir))
    )


def listing_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's nearest transit stop by straight-line distance."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    facts = listing_facts(spark, data_dir)
    return listings.find_nearest_stops(
        facts, get_transit_stops(tables, catalog), tables.zone()
    )


def listing_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the places within walking distance of each listing, by category."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    places = listings.extract_places(tables, catalog)
    return listings.summarize_nearby_places(
        listing_facts(spark, data_dir), places, tables.zone()
    )


def listing_transit_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and distance of stops reachable with each additional ride, per listing."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    facts = listing_facts(spark, data_dir)
    return listings.compute_transit_reach(
        facts, route_stops(tables, catalog), tables.zone()
    )


def comparable_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's asking price with an estimate from comparables.

    The comparables are the ten nearest earlier listings of similar size.
    """
    return listings.estimate_prices_from_comparables(
        listing_facts(spark, data_dir), DEFAULT_ZONE
    )


def listing_shape_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's distance to the nearest shape of each type (road, wood, etc.)."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    map_layers = layers.build_layers(tables, catalog)
    return listings.compute_shape_distances(
        listing_facts(spark, data_dir), map_layers, tables.zone()
    )


def district_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report asking prices per square metre within each map boundary, by month and overall."""
    tables, catalog = read_map_and_catalog(spark, data_dir)
    boundaries = catalog.filter(catalog["featureclass"] == listings.DISTRICT_KEY)
    districts = layers.build_element_polygons(
        layers.resolve_feature_ways(tables, boundaries)
    )
    facts = listing_facts(spark, data_dir)
    return listings.compute_district_price_quartiles(
        facts, districts, tables.tags, tables.zone()
    )


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price from its size and its distance to public transport."""
    inputs = [listing_files(spark, data_dir), *read_map_and_catalog(spark, data_dir)]
    return train_price_model(*inputs, new_scratch_path(spark, "price-model")).read(
        "estimates"
    )


def crawl_to_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawl and return new and existing listings with facts and price estimates."""
    crawl_inputs = [*read_crawl_tables(spark, data_dir), listing_files(spark, data_dir)]
    output_path = new_scratch_path(spark, "prices")
    return crawl_to_prices(
        *crawl_inputs, *read_map_and_catalog(spark, data_dir), output_path
    ).read("listings")
