"""Reports on a finished crawl and on the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from landloom.functions.times import format_duration, hour_start
from landloom.functions.urls import url_host
from landloom.operators.copies import drop_duplicates_by_key
from landloom.operators.crawl.outcomes import CrawlResult
from landloom.operators.quantiles import approximate_quantiles
from landloom.operators.ranking import number_rows

# The initial attempt plus two retries.
MAX_ATTEMPTS = 3

_IS_REJECTED = "outcome IN ('blank', 'small')"
_LINK_COUNTS = {
    "found": "true",
    "saved": "outcome = 'saved'",
    "archived": "outcome = 'archived'",
    "duplicates": "outcome = 'duplicate'",
    "link_errors": f"outcome = 'no_id' OR {_IS_REJECTED}",
}


def _aggregate_by_seed(crawl: CrawlResult) -> DataFrame:
    link_stats = crawl.outcomes.groupBy("seed_url").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _LINK_COUNTS.items()
        ),
        expr(
            f"sort_array(collect_set(url) FILTER (WHERE {_IS_REJECTED})) AS rejected_urls"
        ),
        expr(
            f"sum(elapsed_s) FILTER (WHERE outcome = 'saved' OR {_IS_REJECTED}) AS links_s"
        ),
        expr("max(fetched_at) FILTER (WHERE outcome = 'saved') AS last_saved_at"),
    )
    return crawl.visits.join(link_stats, "seed_url", "left").selectExpr(
        "seed_url",
        "host",
        "site",
        "page_no",
        "state",
        "bigint(state IN ('no_rule', 'failed')) AS page_errors",
        *(f"coalesce({name}, 0) AS {name}" for name in _LINK_COUNTS),
        "coalesce(rejected_urls, array()) AS reload",
        "coalesce(seed_elapsed_s, 0) + coalesce(links_s, 0) AS elapsed_s",
        "greatest(seed_fetched_at, last_saved_at) AS finished_at",
    )


def seed_statistics(crawl: CrawlResult) -> DataFrame:
    """Return error counts, links found and saved, URLs to retry and elapsed seconds per seed.

    Seeds that have not been fetched are included.
    """
    return _aggregate_by_seed(crawl).select(
        "seed_url",
        "host",
        "page_no",
        "page_errors",
        "link_errors",
        "found",
        "saved",
        "reload",
        "elapsed_s",
    )


def summarize_sites(crawl: CrawlResult) -> DataFrame:
    """Summarize seed coverage, link outcomes and link error rate per host."""
    return (
        _aggregate_by_seed(crawl)
        .groupBy("host", "site")
        .agg(
            expr("count(*) AS n_seeds"),
            expr("count_if(state = 'pending') AS n_pending"),
            *(F.sum(name).alias(name) for name in ("page_errors", *_LINK_COUNTS)),
        )
        .selectExpr("*", "try_divide(link_errors, found) AS error_share")
    )


def compute_paging_yield(crawl: CrawlResult) -> DataFrame:
    """Compute link counts and the cumulative share saved per host and result page number."""
    return (
        _aggregate_by_seed(crawl)
        .filter("page_no != -1")
        .groupBy("host", "page_no")
        .agg(
            expr("count(*) AS n_seeds"),
            expr("count_if(found = 0) AS n_empty"),
            F.sum("found").alias("found"),
            F.sum("saved").alias("saved"),
        )
        .selectExpr(
            "*", "sum(saved) OVER (PARTITION BY host ORDER BY page_no) AS saved_so_far"
        )
        .withColumn(
            "saved_share",
            expr("try_divide(saved_so_far, sum(saved) OVER (PARTITION BY host))"),
        )
    )


def progress(crawl: CrawlResult, fetches: DataFrame) -> DataFrame:
    """Return the fetched seeds numbered in completion order, each with a formatted log ``line``."""
    finished_seeds, _ = number_rows(
        _aggregate_by_seed(crawl).filter("finished_at IS NOT NULL"),
        ["finished_at", "seed_url"],
        "place",
    )
    line_sql = """format_string(
        '%07.4f%% (%04d of %d seeds) %20s page %2d | at %s, took %s | '
        'links: %2d found, %2d saved, %2d to reload | errors: %2d page, %2d link',
        percent, done_before, total_seeds, host_label, page_no, total_time, process_time,
        found, saved, size(reload), page_errors, link_errors)"""
    return (
        finished_seeds.withColumns(
            {
                "done_before": expr("place - 1"),
                "total_seeds": crawl.visits.selectExpr("count(*)").scalar(),
                "started_at": fetches.selectExpr("min(fetched_at)").scalar(),
            }
        )
        .withColumns(
            {
                "percent": expr("100 * done_before / total_seeds"),
                "host_label": expr("replace(host, 'www.', '')"),
                "total_time": format_duration(
                    "CAST(finished_at - started_at AS decimal(19, 6))"
                ),
                "process_time": format_duration("elapsed_s"),
            }
        )
        .selectExpr(
            "seed_url",
            "finished_at",
            "done_before",
            "total_seeds",
            "percent",
            "host_label",
            "page_no",
            "total_time",
            "process_time",
            "found",
            "saved",
            f"{line_sql} AS line",
        )
    )


def rejected_links(outcomes: DataFrame) -> DataFrame:
    """Return the links with an error outcome, along with the ``reason``."""
    return outcomes.filter(_LINK_COUNTS["link_errors"]).selectExpr(
        "seed_url", "href", "url", "site", "page_id", "outcome AS reason"
    )


def build_retry_queue(
    outcomes: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return pages that failed validation and whose listing is unsaved, with remaining attempts."""
    return (
        outcomes.filter(_IS_REJECTED)
        .select(
            "host",
            "url",
            "site",
            "page_id",
            "load_via",
            "outcome",
            "attempt",
            "seed_url",
        )
        .distinct()
        .groupBy("host", "url", "site", "page_id", "load_via", "outcome", "attempt")
        .agg(F.min("seed_url").alias("seed_url"), expr("count(*) AS n_seeds"))
        .selectExpr(
            "host AS base_url",
            "url",
            "site",
            "page_id",
            "load_via",
            "seed_url",
            "n_seeds",
            "outcome AS reason",
            "coalesce(attempt, 0) AS attempts",
            f"greatest({int(max_attempts)} - coalesce(attempt, 0), 0) AS attempts_left",
        )
    )


def _deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    enriched = fetches.withColumns(
        {"host": url_host("url"), "failed": expr("error IS NOT NULL")}
    )
    return drop_duplicates_by_key(
        enriched.drop("url", "html", "error", "frame_no"), "fetch_id"
    )


def compute_fetch_health(fetches: DataFrame) -> DataFrame:
    """Aggregate fetch, error and retry counts and elapsed time per host, load method and hour.

    Supports both batch and streaming input.
    """
    return (
        _deduplicate_fetches(fetches)
        .groupBy("host", "load_via", hour_start("fetched_at").alias("hour_start"))
        .agg(
            expr("count(*) AS n_fetches"),
            count_if("failed").alias("n_errors"),
            expr("count_if(attempt > 1) AS n_retries"),
            F.sum("elapsed_s").alias("total_s"),
            F.max("elapsed_s").alias("max_s"),
        )
    )


def compute_fetch_time_quantiles(fetches: DataFrame) -> DataFrame:
    """Compute approximate fetch latency quantiles per host and load method."""
    timed_fetches = _deduplicate_fetches(fetches.filter("elapsed_s IS NOT NULL"))
    return approximate_quantiles(
        timed_fetches, ["host", "load_via"], "elapsed_s", "n_fetches", "_s"
    )
