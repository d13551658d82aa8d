"""Extract each page's latest attempt, size, links and tables from the fetch log.

HTML makes up most of the log's size, so the required fields are extracted before any shuffle.
Attempts are selected with aggregates, so map-side combining limits skew from often-refetched URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    octet_length,
    struct,
    transform,
    unix_seconds,
    when,
)

from landloom.functions import html
from landloom.functions.text import json_escaped_length, trim_document
from landloom.functions.times import to_utc_instant
from landloom.functions.urls import url_host
from landloom.runtime import (
    prevent_filter_pushdown,
    join_lookup,
    repartition_for_parsing,
)
from landloom.sources.positions import rows_at

PAGE_KEY = ["url", "load_via"]

FRAME_WAIT_MINUTES = 10

# The markup a browser returns when nothing has loaded.
_EMPTY_PAGE = "<head></head><body></body></html>"
_EMPTY_PAGE_PATTERN = f'<html xmlns="[^"]*+">{_EMPTY_PAGE}'

_LOADED_FRAMES_FILTER = "FILTER (WHERE frame_no = 1 AND document IS NOT NULL)"
_LAST_FRAME_SQL = f"max_by(document, fetch_id) {_LOADED_FRAMES_FILTER} AS frame"
_DOCUMENTS_SQL = "array_compact(array(coalesce(main, ''), frame)) AS html"


def filter_framed_fetches(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rendered fetches from hosts whose rule has an ``iframe_selector``."""
    hosts = rules.filter("iframe_selector IS NOT NULL").select("host")
    rendered = fetches.filter("load_via = 'rendered'")
    return rendered.join(hosts, url_host("url") == col("host"), "left_semi")


def join_frames(main_fetches: DataFrame, frame_fetches: DataFrame) -> DataFrame:
    """Join main fetches to frames fetched up to ten minutes later.

    Returns the columns ``url, attempt, main, frame``.
    """
    # Include the time bucket in the join key to reduce skew from often-refetched URLs.
    time_bucket = floor(
        unix_seconds(to_utc_instant("fetched_at")) / (FRAME_WAIT_MINUTES * 60)
    )

    def prepare_join_side(
        df: DataFrame, frame_no: int, alias: str, *buckets: Column
    ) -> DataFrame:
        row_struct = struct("*").alias(alias)
        bucket_col = explode(array(*buckets)).alias("slot")
        return df.filter(col("frame_no") == frame_no).select(
            "url", "attempt", bucket_col, row_struct
        )

    window_end_sql = f"main.fetched_at + INTERVAL {FRAME_WAIT_MINUTES} MINUTES"
    return (
        prepare_join_side(main_fetches, 0, "main", time_bucket)
        .join(
            prepare_join_side(frame_fetches, 1, "frame", time_bucket, time_bucket - 1),
            ["url", "attempt", "slot"],
        )
        .filter(f"frame.fetched_at BETWEEN main.fetched_at AND {window_end_sql}")
        .drop("slot")
    )


def get_latest_attempts(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the latest main fetch per URL and load method, with ``main`` and ``frame`` documents.

    The log's ``document`` column may hold the text or any value derived from it; null means the
    fetch failed. ``fetch_id`` and ``frame_id`` identify the two selected fetches.
    """
    main_fetches = log.filter("frame_no = 0")
    frame_fetches = filter_framed_fetches(log, rules).filter("frame_no = 1")
    latest_attempts = main_fetches.groupBy(PAGE_KEY).agg(
        F.max("attempt").alias("attempt")
    )
    latest_main_sql = """max_by(struct(fetch_id, attempt, fetched_at, elapsed_s, document AS main),
        struct(attempt, fetch_id)) FILTER (WHERE frame_no = 0)"""
    frame_id_sql = f"max(fetch_id) {_LOADED_FRAMES_FILTER} AS frame_id"
    return (
        main_fetches.unionByName(
            join_lookup(
                frame_fetches, latest_attempts, [*PAGE_KEY, "attempt"], "left_semi"
            )
        )
        .groupBy(PAGE_KEY)
        .agg(
            expr(latest_main_sql).alias("last"),
            expr(_LAST_FRAME_SQL),
            expr(frame_id_sql),
        )
        .select(*PAGE_KEY, "last.*", "frame", "frame_id")
    )


def assemble_pages(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the latest attempt's trimmed ``html`` (main, then frame) per URL and load method."""
    pages = get_latest_attempts(
        fetches.withColumn("document", trim_document("html")), rules
    )
    return pages.selectExpr(
        *PAGE_KEY, "fetch_id", "attempt", "fetched_at", _DOCUMENTS_SQL
    )


def with_documents(selected_attempts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``html`` to the attempts selected by :func:`get_latest_attempts`, scanning the log once.

    The log must have a ``place`` (row position) column, and ``places`` lists the positions of each
    attempt's documents. The scan is filtered to those rows, so only the selected pages' HTML is
    shuffled, and only once.
    """
    row_positions = selected_attempts.selectExpr("explode(places) AS place")
    latest_main_sql = "max_by(document, fetch_id) FILTER (WHERE frame_no = 0) AS main"
    documents = (
        rows_at(
            fetches.select(
                "place", *PAGE_KEY, "attempt", "fetch_id", "frame_no", "html"
            ),
            row_positions,
        )
        .withColumn("document", trim_document("html"))
        .groupBy(*PAGE_KEY, "attempt")
        .agg(expr(latest_main_sql), expr(_LAST_FRAME_SQL))
    )
    return (
        selected_attempts.join(documents, [*PAGE_KEY, "attempt"], "left")
        .withColumn("frame", expr("IF(frame_id IS NULL, NULL, frame)"))
        .selectExpr("* EXCEPT (main, frame, places)", _DOCUMENTS_SQL)
    )


def document_size(
    document: Column, enough: int | None = None, row_position: Column | None = None
) -> Column:
    """Return ``struct<is_blank, n_bytes>`` for a trimmed document as serialized in the archive.

    JSON escaping can only increase the size, so escapes are not counted once the unescaped size
    reaches the ``enough`` threshold. If given, ``row_position`` is added as a third field.
    """

    def build_size_struct(text: Column) -> Column:
        is_empty_page = text.endswith(_EMPTY_PAGE) & text.rlike(
            rf"\A(?:{_EMPTY_PAGE_PATTERN})++\z"
        )
        n_bytes = json_escaped_length(text)
        if enough is not None:
            unescaped_bytes = octet_length(text)
            n_bytes = when(unescaped_bytes >= enough, unescaped_bytes).otherwise(
                n_bytes
            )
        fields = [
            ((text == "") | is_empty_page).alias("is_blank"),
            n_bytes.alias("n_bytes"),
        ]
        return when(
            text.isNotNull(),
            struct(fields if row_position is None else [*fields, row_position]),
        )

    return get(transform(array(document), build_size_struct), 0)


def extract_page_links(fetches: DataFrame) -> DataFrame:
    """Extract all hyperlinks from each main document, numbered in document order."""
    return (
        repartition_for_parsing(fetches.filter("frame_no = 0 AND html IS NOT NULL"))
        .select("fetch_id", "url", html.extract_hyperlinks("html").alias("hrefs"))
        .distinct()
        .selectExpr("fetch_id", "url", "posexplode_outer(hrefs) AS (place, href)")
        .filter("place IS NOT NULL")
        .selectExpr("fetch_id", "place + 1 AS link_no", "url", "href")
    )


def extract_page_tables(fetches: DataFrame) -> DataFrame:
    """Extract the ``header`` and ``body`` rows of each fetch's first HTML table, if it has both."""
    tables = (
        repartition_for_parsing(fetches.filter("html IS NOT NULL"))
        .select("fetch_id", "url", html.extract_first_table("html").alias("markup"))
        .withColumns(
            {
                "header": html.extract_table_header("markup"),
                "body": html.extract_table_body("markup"),
            }
        )
        .drop("markup")
    )
    return (
        prevent_filter_pushdown(tables)
        .filter("header IS NOT NULL AND body IS NOT NULL")
        .distinct()
    )


def extract_table_records(tables: DataFrame) -> DataFrame:
    """Explode :func:`extract_page_tables` output into ``row_no`` and ``cells`` keyed by header."""
    rows = tables.selectExpr("fetch_id", "header", "posexplode(body) AS (place, texts)")
    cells = html.build_table_record("header", "texts").alias("cells")
    return prevent_filter_pushdown(
        rows.select("fetch_id", expr("place + 1 AS row_no"), cells)
    )
