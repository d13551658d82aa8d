"""Classify listing links by validating their pages and choosing which duplicate to save."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, lit, struct, when

from landloom.functions.text import json_escaped_length, trim_document
from landloom.operators.crawl.links import (
    CrawlMetadata,
    extract_crawl_metadata,
    extract_listing_links,
    build_seed_visits,
)
from landloom.operators.crawl.pages import PAGE_KEY, document_size, get_latest_attempts
from landloom.runtime import (
    prevent_filter_pushdown,
    run_concurrently,
    join_lookup,
    materialize,
)

# Smaller records are assumed to be error or consent pages rather than listings.
MIN_RECORD_BYTES = 6200

# Overhead of an indented JSON record (keys, punctuation, timestamp) and of a second document.
_RECORD_OVERHEAD_BYTES = 148
_FRAME_OVERHEAD_BYTES = 12


class CrawlResult(NamedTuple):
    """A finished crawl: one row per seed in ``visits``, one per listing link in ``outcomes``."""

    visits: DataFrame
    outcomes: DataFrame


def _link_bytes() -> Column:
    return json_escaped_length(concat("host", "page_id", "seed_url", "url"))


def _with_verdict(links_with_sizes: DataFrame, min_bytes: int) -> DataFrame:
    base_bytes = expr(
        f"{_RECORD_OVERHEAD_BYTES} + main.n_bytes + nvl({_FRAME_OVERHEAD_BYTES} + frame.n_bytes, 0)"
    )
    return links_with_sizes.withColumn(
        "record_bytes", when(expr("NOT main.is_blank"), base_bytes + _link_bytes())
    ).selectExpr(
        "* EXCEPT (main, frame)",
        f"nvl2(record_bytes, IF(record_bytes < {int(min_bytes)}, 'small', 'ok'), 'blank') verdict",
    )


def validate_links(
    links: DataFrame, page_sizes: DataFrame, min_bytes: int = MIN_RECORD_BYTES
) -> DataFrame:
    """Add each link's latest fetch, ``record_bytes`` and ``verdict`` (blank, small or ok)."""
    return _with_verdict(links.join(page_sizes, PAGE_KEY, "left"), min_bytes)


def classify_outcomes(validated_links: DataFrame, archived: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: no_id, archived, saved, duplicate, or else the link's verdict.

    Among a listing's links with a valid page, the earliest fetched is marked as saved.
    """
    archive_lookup = archived.selectExpr("file_name", "true AS is_archived")
    links = materialize(
        join_lookup(validated_links, archive_lookup, "file_name", "left"), "links"
    )
    sort_key_sql = "struct(fetched_at, url, seed_url, href)"
    first_valid_links = (
        links.filter("verdict = 'ok' AND is_archived IS NULL")
        .groupBy("site", "page_id")
        .agg(expr(f"min({sort_key_sql}) AS saver"))
    )
    return join_lookup(
        links, first_valid_links, ["site", "page_id"], "left"
    ).selectExpr(
        "* EXCEPT (is_archived, saver)",
        f"""CASE WHEN page_id IS NULL THEN 'no_id'
                 WHEN is_archived THEN 'archived'
                 WHEN saver IS NULL THEN verdict
                 WHEN saver = {sort_key_sql} THEN 'saved'
                 ELSE 'duplicate' END AS outcome""",
    )


def _compute_visits_and_page_sizes(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    enough: int | None = None,
) -> list[DataFrame]:
    """Compute seed visits and the size of each page's latest attempt in one pass over the log."""
    seeds, log = extract_crawl_metadata(templates, rules, fetches, enough)
    log = materialize(log, "digest")
    return run_concurrently(
        fetches.sparkSession,
        lambda: materialize(
            build_seed_visits(CrawlMetadata(seeds, log), rules), "visits"
        ),
        lambda: materialize(get_latest_attempts(log, rules), "page-sizes"),
    )


def validate_pages(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    min_bytes: int = MIN_RECORD_BYTES,
) -> DataFrame:
    """Return the fetch ID, exact ``record_bytes`` and verdict for each seed and listing URL."""
    visits, page_sizes = _compute_visits_and_page_sizes(templates, rules, fetches)
    validated_links = validate_links(
        extract_listing_links(visits).filter("page_id IS NOT NULL"),
        page_sizes,
        min_bytes,
    )
    return validated_links.select(
        "seed_url", "url", "fetch_id", "record_bytes", "verdict"
    ).distinct()


def evaluate_crawl(
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    archived: DataFrame,
    min_bytes: int = MIN_RECORD_BYTES,
) -> CrawlResult:
    """Evaluate a fetch log against ``archived``, the distinct file names of earlier listings.

    If the log has a ``place`` column, each outcome lists its documents' row positions in ``places``.
    """
    visits, page_sizes = _compute_visits_and_page_sizes(
        templates, rules, fetches, enough=min_bytes
    )
    if "place" in fetches.columns:
        page_sizes = page_sizes.withColumn(
            "places", expr("array_compact(array(main.place, frame.place))")
        )
    validated_links = validate_links(
        extract_listing_links(visits), page_sizes, min_bytes
    ).drop("record_bytes")
    return CrawlResult(visits, classify_outcomes(validated_links, archived))


def select_candidate_links(links: DataFrame) -> DataFrame:
    """Keep the link with the largest record per page and listing; it passes validation if any does.

    This avoids join fan-out between fetches and links when many seeds link to the same page.
    """
    return (
        links.filter("page_id IS NOT NULL")
        .groupBy(*PAGE_KEY, "site", "page_id")
        .agg(F.max(struct(_link_bytes(), "seed_url", "host")).alias("link"))
        .select(*PAGE_KEY, "site", "page_id", "link.seed_url", "link.host")
    )


def filter_valid_fetches(
    fetches: DataFrame, candidate_links: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the main fetches that pass validation without a frame, with their link and ``html``.

    If both inputs were salted by ``runtime.salt_join_inputs``, the ``lane`` salt column is added
    to the join keys.
    """
    join_keys = [*PAGE_KEY, "lane"] if "lane" in candidate_links.columns else PAGE_KEY
    attempts = fetches.filter("frame_no = 0 AND html IS NOT NULL").join(
        candidate_links, join_keys
    )
    attempts_with_sizes = attempts.withColumn("html", trim_document("html")).withColumn(
        "main", document_size(col("html"), enough=min_bytes)
    )
    null_frame = lit(None).cast(attempts_with_sizes.schema["main"].dataType)
    validated = _with_verdict(
        prevent_filter_pushdown(attempts_with_sizes).withColumn("frame", null_frame),
        min_bytes,
    )
    return validated.filter("verdict = 'ok'").withColumn("html", array("html"))
