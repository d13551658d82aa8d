"""Jobs that train the price model and apply it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landloom.model import MapTables
from landloom.operators import listings, prices
from landloom.operators.maps.transport import get_transit_stops
from landloom.plans import crawl
from landloom.runtime import run_concurrently, materialize, tidying_up
from landloom.sources.archive import (
    read_indexed_names,
    listing_records,
    read_listing_files,
)
from landloom.sources.releases import Release, require_latest_release, publish


def _with_stop_distance(
    files: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    zone: int | None,
    how: str = "inner",
) -> DataFrame:
    zone = tables.zone(zone)
    facts = materialize(listings.extract_listing_facts(listing_records(files)), "facts")
    return facts.join(
        listings.find_nearest_stops(facts, get_transit_stops(tables, catalog), zone),
        "file_name",
        how,
    )


def _train_and_publish(
    enriched: DataFrame, output: str, test_from: datetime.date
) -> Release:
    dataset = materialize(prices.with_split(enriched, test_from), "priced")
    coefficients = prices.fit(dataset.filter("split = 'train'"))
    scored = prices.predict(dataset, coefficients)
    model = dataset.sparkSession.range(1, numPartitions=1).select(
        *(lit(value).cast("double").alias(term) for term, value in coefficients.items())
    )
    estimates = scored.select("file_name", "split", "price", "predicted_price")
    errors = prices.compute_prediction_errors(scored)
    return publish(output, {"model": model, "estimates": estimates, "errors": errors})


def _estimate_prices(enriched: DataFrame, model: str) -> DataFrame:
    coefficients = (
        require_latest_release(enriched.sparkSession, model)
        .read("model")
        .first()
        .asDict()
    )
    return prices.predict(enriched, coefficients)


@tidying_up()
def train_price_model(
    listing_files: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
    test_from: datetime.date = prices.TEST_START_DATE,
) -> Release:
    """Fit the price model on older listings and publish it with its estimates and held-out error."""
    return _train_and_publish(
        _with_stop_distance(listing_files, tables, catalog, zone), output, test_from
    )


@tidying_up()
def estimate_prices(
    listing_files: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    model: str,
    output: str,
    zone: int | None = None,
) -> Release:
    """Estimate the prices of new listings with a saved model."""
    scored = _estimate_prices(
        _with_stop_distance(listing_files, tables, catalog, zone), model
    )
    return publish(
        output, {"estimates": scored.select("file_name", "price", "predicted_price")}
    )


@tidying_up()
def crawl_to_prices(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    listing_files: DataFrame,
    tables: MapTables,
    catalog: DataFrame,
    output: str,
    zone: int | None = None,
    test_from: datetime.date = prices.TEST_START_DATE,
) -> Release:
    """Archive crawled and historical listings; publish their facts, nearest stop and price estimate.

    Intermediate results go to the ``archive``, ``retries`` and ``model`` subdirectories. The model
    is trained on historical listings only. Corrupt files go to ``quarantine`` and are not re-saved.
    """
    spark = fetches.sparkSession
    archive_path = f"{output}/archive"
    model_path = f"{output}/model"
    crawl.import_listing_files(listing_files, archive_path)
    crawl.archive_listings(templates, rules, fetches, archive_path, compress=True)
    files = read_listing_files(spark, archive_path)
    archived_names = read_indexed_names(spark, archive_path)
    enriched, origins, _ = run_concurrently(
        spark,
        lambda: materialize(
            _with_stop_distance(files, tables, catalog, zone, "left"), "located"
        ),
        lambda: materialize(files.select("file_name", "origin"), "origins"),
        lambda: crawl.queue_retries(
            templates, rules, fetches, archived_names, f"{output}/retries"
        ),
    )
    corrupt_files = origins.join(enriched, "file_name", "left_anti")
    leading_cols = ["file_name", "site", "page_id", "origin"]
    enriched = enriched.join(origins, "file_name").select(
        *leading_cols, *enriched.drop(*leading_cols).columns
    )
    _train_and_publish(enriched.filter("origin = 'earlier'"), model_path, test_from)
    quarantine = corrupt_files.selectExpr("file_name", "'corrupt' AS reason")
    return publish(
        output,
        {"listings": _estimate_prices(enriched, model_path), "quarantine": quarantine},
    )
