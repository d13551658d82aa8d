"""Jobs that build the crawl frontier, archive listings, queue retries and report progress."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landloom.model import union_all
from landloom.operators.crawl import links, outcomes, pages, proxies, reports, seeds
from landloom.operators.crawl.outcomes import MIN_RECORD_BYTES
from landloom.runtime import materialize, tidying_up
from landloom.sources import archive
from landloom.sources.positions import with_row_positions
from landloom.sources.releases import Layout, Release, publish


@tidying_up()
def expand_seeds(templates: DataFrame, output: str, salt: str | None = None) -> Release:
    """Write the seed URLs, shuffled if ``salt`` is given, and the templates that yield no URLs."""
    expanded = seeds.expand_templates(templates)
    if salt is not None:
        expanded = seeds.shuffle_seeds(expanded, salt)
    return publish(
        output, {"seeds": expanded, "unusable": seeds.find_invalid_templates(templates)}
    )


@tidying_up()
def resume_frontier(
    templates: DataFrame, rules: DataFrame, fetches: DataFrame, output: str
) -> Release:
    """Write the seed states, next frontier and hosts without a rule for an interrupted crawl."""

    def build_derived_tables(release: Release) -> dict[str, DataFrame]:
        states = release.read("states")
        unmatched_by_host = states.filter("state = 'no_rule'").groupBy(
            "host", col("state").alias("error")
        )
        return {
            "next_frontier": states.filter("next_load_via IS NOT NULL"),
            "errors": unmatched_by_host.agg(expr("count(*) AS n_seeds")),
        }

    visits = links.build_seed_visits(
        links.extract_crawl_metadata(templates, rules, fetches), rules
    )
    return publish(
        output, {"states": links.frontier(visits)}, derived=build_derived_tables
    )


@tidying_up()
def archive_listings(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    output: str,
    listing_files: DataFrame | None = None,
    min_bytes: int = MIN_RECORD_BYTES,
    compress: bool = False,
) -> Release:
    """Append a crawl's new listings to the archive, with rejected links and seed statistics.

    Listings already in the archive or in ``listing_files`` are skipped, not updated.
    Records are written as JSON Lines, gzipped if ``compress`` is set.
    """
    existing_names = archive.archived_names(fetches.sparkSession, output, listing_files)
    fetches = with_row_positions(fetches)
    crawl = outcomes.evaluate_crawl(
        templates, rules, fetches, existing_names, min_bytes
    )
    crawl = crawl._replace(outcomes=materialize(crawl.outcomes, "outcomes"))
    saved = crawl.outcomes.filter("outcome = 'saved'")
    tables = {
        "rejected_links": reports.rejected_links(crawl.outcomes),
        "seed_statistics": reports.seed_statistics(crawl),
    }
    saved_with_html = pages.with_documents(saved, fetches)
    return archive.append_listings(
        output, saved, saved_with_html, tables, compress=compress
    )


def import_listing_files(listing_files: DataFrame, output: str) -> Release:
    """Append listing files to the archive unchanged, skipping those already archived."""
    existing_names = archive.read_indexed_names(listing_files.sparkSession, output)
    return archive.append_files(
        output, listing_files.join(existing_names, "file_name", "left_anti")
    )


@tidying_up()
def queue_retries(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    archived: DataFrame,
    output: str,
    min_bytes: int = MIN_RECORD_BYTES,
    max_attempts: int = reports.MAX_ATTEMPTS,
) -> Release:
    """Write rejected pages to ``queue``, or to ``given_up`` if their retries are exhausted."""
    crawl = outcomes.evaluate_crawl(templates, rules, fetches, archived, min_bytes)
    failed = materialize(
        reports.build_retry_queue(crawl.outcomes, max_attempts), "retries"
    )
    retryable = failed.filter("attempts_left > 0")
    exhausted = failed.filter("attempts_left = 0")
    return publish(output, {"queue": retryable, "given_up": exhausted})


@tidying_up()
def report_progress(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    archived: DataFrame,
    output: str,
    min_bytes: int = MIN_RECORD_BYTES,
) -> Release:
    """Write crawl progress as a table and as a text log with one line per completed seed."""
    crawl = outcomes.evaluate_crawl(templates, rules, fetches, archived, min_bytes)
    progress = reports.progress(crawl, fetches)
    log = progress.orderBy("done_before").select("line")
    return publish(
        output, {"progress": progress.drop("line"), "log": log}, {"log": Layout("text")}
    )


@tidying_up()
def refresh_proxies(
    fetches: DataFrame,
    output: str,
    codes: Sequence[str] = proxies.COUNTRY_CODES,
    tiers: Sequence[str] = proxies.ANONYMITY_TIERS,
) -> Release:
    """Write the usable proxies from each fetched list, and report lists with none in ``errors``."""
    proxy_lists = materialize(proxies.proxy_lists(fetches), "proxy-lists")
    usable = proxies.select_usable_proxies(proxy_lists, codes, tiers)
    errors = proxy_lists.join(usable, "fetch_id", "left_anti").selectExpr(
        "fetch_id", "url", "'no_usable_proxy' AS error"
    )
    return publish(output, {"proxies": usable, "errors": errors})


def convert_listing_files(listing_files: DataFrame, output: str) -> Release:
    """Compact small listing files into a table partitioned by site, quarantining corrupt files."""
    site_layout = Layout(folders_by="site")

    def build_file_reports(release: Release) -> dict[str, DataFrame]:
        # Identify corrupt files by their missing records to avoid reading file contents twice.
        valid = release.read("listings", layout=site_layout)
        file_names = archive.split_file_names(listing_files.select("file_name"))
        corrupt = file_names.join(valid, "file_name", "left_anti").selectExpr(
            "*", "'corrupt' AS status"
        )
        return {
            "files": union_all(
                [corrupt, valid.selectExpr("* EXCEPT (html)", "'ok' AS status")]
            ),
            "quarantine": corrupt.selectExpr("file_name", "status AS reason"),
        }

    tables = {"listings": archive.listing_records(listing_files)}
    return publish(
        output, tables, {"listings": site_layout}, derived=build_file_reports
    )
