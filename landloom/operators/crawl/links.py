"""Derive each seed's crawl state and listing links from the fetch log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from landloom.functions import html, urls
from landloom.functions.text import trim_document
from landloom.operators.crawl.pages import document_size
from landloom.operators.crawl.seeds import expand_templates
from landloom.runtime import (
    flag_candidate_rows,
    materialize_with_metric,
    repartition_for_parsing,
)

# With (?d) (UNIX_LINES), a dot matches anything but a line feed, as in most other regex dialects.
_LINK_PATTERN_SQL = "'(?d)' || link_pattern"


class CrawlMetadata(NamedTuple):
    """A crawl's ``seeds`` and its fetch ``log``, with the HTML replaced by extracted metadata."""

    seeds: DataFrame
    log: DataFrame


def extract_crawl_metadata(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    size_threshold: int | None = None,
) -> CrawlMetadata:
    """Extract the metadata needed to evaluate the crawl in one map-side pass over the documents.

    ``document`` holds the ``pages.document_size`` struct, including ``place`` if the log has that
    column. For seed pages, ``hrefs`` holds the listing links.
    """
    seeds, n_seeds = materialize_with_metric(
        expand_templates(templates), "seeds", "count(*)"
    )
    flagged_fetches = flag_candidate_rows(
        fetches, seeds.selectExpr("seed_url AS url"), n_seeds, "url"
    )
    row_position = col("place") if "place" in fetches.columns else None
    metadata_columns = {
        "host": urls.url_host("url"),
        "failed": expr("html IS NULL"),
        "document": document_size(trim_document("html"), size_threshold, row_position),
        "hrefs": html.extract_hyperlinks(
            expr("IF(may_be_wanted AND frame_no = 0, html, NULL)")
        ),
    }
    matching_hrefs = expr(
        f"filter(array_distinct(hrefs), href -> regexp_like(href, {_LINK_PATTERN_SQL}))"
    )
    log = (
        repartition_for_parsing(flagged_fetches, fetches)
        .withColumns(metadata_columns)
        .join(rules.select("host", "link_pattern"), "host", "left")
        .withColumn("hrefs", matching_hrefs)
        .drop("html", "error", "host", "link_pattern", "place")
    )
    return CrawlMetadata(seeds, log)


def build_seed_visits(metadata: CrawlMetadata, rules: DataFrame) -> DataFrame:
    """Return one row per seed with its host's rule and aggregated fetch results.

    ``hrefs`` holds the distinct listing links from the latest plain attempt, falling back to the
    latest rendered attempt if there are none; ``found_via`` records which was used. ``state`` is
    ``no_rule``, ``pending``, ``done``, ``needs_render``, ``failed`` or ``no_links``.
    """
    seeds, log = metadata
    attempts = log.filter("may_be_wanted").drop("document").distinct()
    latest_attempt_aggs = (
        expr(f"""max_by(struct(failed, hrefs), struct(attempt, fetch_id))
                FILTER (WHERE frame_no = 0 AND load_via = '{method}') AS {method}""")
        for method in ("plain", "rendered")
    )
    seed_results = attempts.groupBy(expr("url AS seed_url")).agg(
        *latest_attempt_aggs,
        expr("count_if(frame_no = 0) AS tries"),
        F.sum("elapsed_s").alias("seed_elapsed_s"),
        F.max("fetched_at").alias("seed_fetched_at"),
    )
    return (
        seeds.join(seed_results, "seed_url", "left")
        .join(rules.drop("iframe_selector"), "host", "left")
        .selectExpr(
            "* EXCEPT (plain, rendered, tries)",
            "coalesce(tries, 0) AS n_tries",
            "IF(array_size(plain.hrefs) > 0, 'plain', 'rendered') AS found_via",
            "IF(array_size(plain.hrefs) > 0, plain.hrefs, rendered.hrefs) AS hrefs",
            """CASE WHEN site IS NULL THEN 'no_rule'
                    WHEN coalesce(tries, 0) = 0 THEN 'pending'
                    WHEN array_size(plain.hrefs) > 0 OR array_size(rendered.hrefs) > 0 THEN 'done'
                    WHEN rendered IS NULL THEN 'needs_render'
                    WHEN rendered.failed THEN 'failed'
                    ELSE 'no_links' END AS state""",
        )
    )


def frontier(visits: DataFrame) -> DataFrame:
    """Return each seed's state, with ``next_load_via`` set for seeds that still need a fetch."""
    return visits.selectExpr(
        "seed_url",
        "host",
        "site",
        "n_tries",
        "state",
        """CASE WHEN state IN ('pending', 'failed') THEN 'plain'
                WHEN state = 'needs_render' THEN 'rendered' END AS next_load_via""",
    )


def extract_listing_links(visits: DataFrame) -> DataFrame:
    """Return one row per seed and link with its canonical ``url``, ``page_id`` and ``file_name``."""
    seed_columns = ["seed_url", "host", "site", "load_via", "found_via", "link_pattern"]
    return (
        visits.selectExpr(*seed_columns, "explode(hrefs) AS href")
        .withColumn("url", urls.canonical_url("href", "host"))
        .withColumn("page_id", urls.listing_id("url", _LINK_PATTERN_SQL))
        .withColumn("file_name", urls.archive_file_name("site", "page_id"))
        .drop("link_pattern")
    )


def find_links(templates: DataFrame, rules: DataFrame, fetches: DataFrame) -> DataFrame:
    """Run :func:`extract_listing_links` on a crawl, using only its search result pages."""
    return extract_listing_links(
        build_seed_visits(extract_crawl_metadata(templates, rules, fetches), rules)
    )


def find_id_collisions(links: DataFrame) -> DataFrame:
    """Find listing IDs shared by multiple URLs. The archive keeps only one page per listing."""
    # Unpivot URLs and seeds into separate rows so that seeds can be counted without collecting them.
    link_and_seed_sql = "array(struct(url AS link, NULL AS seed), struct(NULL AS link, seed_url AS seed))"
    return (
        links.filter("page_id IS NOT NULL")
        .selectExpr("site", "page_id", f"inline({link_and_seed_sql})")
        .distinct()
        .groupBy("site", "page_id")
        .agg(
            count("link").alias("n_urls"),
            expr("sort_array(collect_list(link)) AS urls"),
            count("seed").alias("n_seeds"),
        )
        .filter("n_urls > 1")
    )
