"""Queries for the listing site crawl: seeds, pages, links, outcomes and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landloom.operators.crawl import links, outcomes, pages, reports, seeds
from landloom.plans import crawl as jobs
from landloom.queries.inputs import read_crawl_tables, listing_files
from landloom.runtime import new_scratch_path
from landloom.sources.archive import read_archive
from landloom.sources.tables import read_table


def _read_archived_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_files(spark, data_dir).select("file_name")


def _load_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.find_links(*read_crawl_tables(spark, data_dir))


def _load_crawl_result(spark: SparkSession, data_dir: str) -> outcomes.CrawlResult:
    return outcomes.evaluate_crawl(
        *read_crawl_tables(spark, data_dir), _read_archived_file_names(spark, data_dir)
    )


def expand_seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the search templates into result page URLs with host and page number."""
    templates = read_table(spark, data_dir, "search_templates")
    return jobs.expand_seeds(templates, new_scratch_path(spark, "seeds")).read("seeds")


def shuffle_frontier(spark: SparkSession, data_dir: str, salt: str = "") -> DataFrame:
    """Return the seeds in a deterministic pseudorandom order to spread requests across sites."""
    seed_urls = seeds.expand_templates(read_table(spark, data_dir, "search_templates"))
    return seeds.shuffle_seeds(seed_urls.select("seed_url", "host"), salt)


def resume_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seed's state and next fetch method after an interrupted crawl."""
    output = new_scratch_path(spark, "frontier")
    return jobs.resume_frontier(*read_crawl_tables(spark, data_dir), output).read(
        "states"
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all hyperlink targets from the fetched main documents."""
    return pages.extract_page_links(read_table(spark, data_dir, "page_fetches"))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the first HTML table of each fetched page into one row per named cell."""
    records = pages.extract_table_records(
        pages.extract_page_tables(read_table(spark, data_dir, "page_fetches"))
    )
    return records.selectExpr(
        "fetch_id", "row_no", "explode(cells) AS (column_name, cell)"
    )


def refresh_proxy_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed HTTPS proxies in the highest anonymity tier of each fetched proxy list."""
    fetches = read_table(spark, data_dir, "page_fetches")
    return jobs.refresh_proxies(fetches, new_scratch_path(spark, "proxies")).read(
        "proxies"
    )


def assemble_page_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's latest attempt: its main document and, if the site uses one, its iframe."""
    _, rules, fetches = read_crawl_tables(spark, data_dir)
    return pages.assemble_pages(fetches, rules)


def links_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct listing links per seed, using the rendered fetch only if the plain one has none."""
    return _load_listing_links(spark, data_dir).select(
        "seed_url", "href", "site", "found_via"
    )


def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing link with its canonical URL, listing ID and archive file name."""
    return _load_listing_links(spark, data_dir).select(
        "seed_url", "href", "site", "url", "page_id", "file_name"
    )


def listing_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing IDs shared by multiple distinct URLs."""
    return links.find_id_collisions(_load_listing_links(spark, data_dir))


def gate_listing_pages(
    spark: SparkSession, data_dir: str, min_bytes: int = outcomes.MIN_RECORD_BYTES
) -> DataFrame:
    """Classify each seed's listing pages by record size as blank, too small or valid."""
    return outcomes.validate_pages(*read_crawl_tables(spark, data_dir), min_bytes)


def link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing link as already archived, saved, a duplicate or an error."""
    classified_links = _load_crawl_result(spark, data_dir).outcomes
    return classified_links.select(
        "seed_url", "href", "url", "site", "page_id", "outcome"
    )


def crawl_listing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listing job end to end and return the records it added to the archive."""
    output = new_scratch_path(spark, "archive")
    jobs.archive_listings(
        *read_crawl_tables(spark, data_dir), output, listing_files(spark, data_dir)
    )
    records = read_archive(spark, output)
    return records.select(
        "site", "page_id", "base_url", "html", "seed_url", "timestamp", "url"
    )


def crawl_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report found, saved and failed link counts, links to reload and time spent per seed."""
    return reports.seed_statistics(_load_crawl_result(spark, data_dir))


def site_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize frontier coverage, link outcomes and error rate per host."""
    return reports.summarize_sites(_load_crawl_result(spark, data_dir))


def paging_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings per host and result page number to help tune the page limit."""
    return reports.compute_paging_yield(_load_crawl_result(spark, data_dir))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages that failed validation, with attempts made and remaining."""
    inputs = [
        *read_crawl_tables(spark, data_dir),
        _read_archived_file_names(spark, data_dir),
    ]
    release = jobs.queue_retries(*inputs, new_scratch_path(spark, "retries"))
    return release.read("queue").union(release.read("given_up"))


def crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeds in completion order, with cumulative progress and timings."""
    inputs = [
        *read_crawl_tables(spark, data_dir),
        _read_archived_file_names(spark, data_dir),
    ]
    return jobs.report_progress(*inputs, new_scratch_path(spark, "progress")).read(
        "progress"
    )


def approx_fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fetch time quantiles per host and load method to help tune timeouts."""
    return reports.compute_fetch_time_quantiles(
        read_table(spark, data_dir, "page_fetches")
    )


TRIMMED_FETCHES_SQL = r"""
SELECT DISTINCT * EXCLUDE (html),
    regexp_replace(html, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS html,
    load_via = 'rendered' AND html IS NOT NULL AND split_part(url, '/', 3) IN (
        SELECT host FROM site_rules WHERE iframe_selector IS NOT NULL) AS is_framed
FROM page_fetches
"""

ASSEMBLED_PAGES_SQL = f"""
SELECT m.url, m.load_via, m.fetch_id, m.attempt, m.fetched_at,
    [coalesce(m.html, '')] || IF(f.html IS NULL, [], [f.html]) AS html
FROM ({TRIMMED_FETCHES_SQL}) m
LEFT JOIN (SELECT * FROM ({TRIMMED_FETCHES_SQL}) WHERE frame_no = 1 AND is_framed) f
    USING (url, load_via, attempt)
WHERE m.frame_no = 0
QUALIFY row_number() OVER (
    PARTITION BY m.url, m.load_via ORDER BY m.attempt DESC, m.fetch_id DESC, f.fetch_id DESC) = 1
"""
