"""Streaming jobs over the fetch log. Rows may be duplicated, out of order or days late."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from landloom.functions.text import trim_document
from landloom.functions.urls import archive_file_name
from landloom.model import union_with_table_name
from landloom.operators.copies import drop_duplicates_by_key
from landloom.operators.crawl import outcomes, reports
from landloom.operators.crawl.links import find_links
from landloom.operators.crawl.pages import PAGE_KEY, join_frames, filter_framed_fetches
from landloom.runtime import (
    compute_task_count,
    salt_join_inputs,
    materialize,
    materialize_with_metric,
    prefilter,
    with_settings,
)
from landloom.sources.archive import append_listings, read_names_added_by
from landloom.sources.files import file_stream
from landloom.sources.paths import SharedPath
from landloom.sources.releases import Index, list_releases, publish, read_appended
from landloom.streaming.running import (
    batch_label,
    checkpoint_path,
    is_streaming_release,
    write_release_per_batch,
    start,
    use_rocksdb_state_store,
)

# All archived file names must be in the state store before any page is deduplicated against it.
_UNLIMITED_FILES_PER_BATCH = 2**31 - 1

# Target number of pages per shuffle task, independent of the number of state store partitions.
_PAGES_PER_TASK = 20_000
_SALT_BUCKETS_PER_TASK = 10

_FRAME_PAIR_SCHEMA = "main_fetch_id bigint, frame_fetch_id bigint, url string, attempt int, html array<string>"
_DOCUMENT_SCHEMA = "fetch_id bigint, html string"

# Fetches buffered for future matches, each with the label of the release that stores its document.
_PENDING_INDEX = Index(
    "waiting",
    "fetch_id bigint, url string, attempt int, frame_no int, fetched_at timestamp_ntz, held string",
)


def _get_latest_counts(changes: DataFrame) -> DataFrame:
    """Return the latest counts for each host, load method and hour.

    Counts only increase, so the latest row is the one with the most fetches.
    """
    grouped = changes.groupBy("host", "load_via", "hour_start")
    latest = max_by(struct(*changes.columns), "n_fetches").alias("latest")
    return grouped.agg(latest).select("latest.*")


_HEALTH_INDEX = Index(
    "health",
    """host string, load_via string, hour_start timestamp_ntz, n_fetches bigint, n_errors bigint,
    n_retries bigint, total_s double, max_s double""",
    _get_latest_counts,
)


def archive_new_listings(
    fetch_stream: DataFrame,
    templates: DataFrame,
    rules: DataFrame,
    fetches: DataFrame,
    output: str,
    listing_files: DataFrame | None = None,
    min_bytes: int = outcomes.MIN_RECORD_BYTES,
    state_partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive each listing linked from the fetched result pages once, as its page arrives.

    Listings are deduplicated by file name using keyed state, which is stored on executor disks and
    never expires. Names archived by other jobs are loaded into the state once, at the next start,
    so the data read per batch or restart does not grow with the archive.
    """
    spark = fetch_stream.sparkSession
    external_names, external_name_stream = _read_externally_archived_names(
        spark, output
    )
    archived_names = (
        external_names.union(listing_files.select("file_name"))
        if listing_files
        else external_names
    )
    pending_links = (
        outcomes.select_candidate_links(find_links(templates, rules, fetches))
        .withColumn("file_name", archive_file_name("site", "page_id"))
        .join(archived_names, "file_name", "left_anti")
    )
    pending_links, n_pending = materialize_with_metric(
        pending_links, "awaited", "count(*)"
    )
    n_tasks = compute_task_count(
        spark, max(n_pending, fetches.count()), _PAGES_PER_TASK
    )
    if n_pending <= _PAGES_PER_TASK:
        pending_links = broadcast(pending_links)
    else:
        fetch_stream, pending_links = _copartition_by_page(
            fetch_stream, pending_links, fetches, n_tasks
        )
    valid_fetches = outcomes.filter_valid_fetches(
        fetch_stream, pending_links, min_bytes
    )
    # Only file names go through the state store. An aggregation picks which duplicate to save: it
    # combines duplicates map-side and picks the same row if the batch is replayed.
    unseen_names = drop_duplicates_by_key(
        valid_fetches.select("file_name").union(external_name_stream), "file_name"
    )
    events = union_with_table_name(
        {
            "copy": valid_fetches,
            "unseen": unseen_names,
            "archived": external_name_stream,
        },
        "event",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_cols = "fetched_at, fetch_id, url, seed_url"
        listing_struct = f"struct({order_cols}, site, page_id, host, html)"
        listings = batch_df.groupBy("file_name").agg(
            expr(
                f"min_by({listing_struct}, struct({order_cols})) FILTER (WHERE event = 'copy') AS first"
            ),
            expr(
                "bool_or(event = 'unseen') AND bool_and(event != 'archived') AS is_new"
            ),
        )
        with with_settings(
            batch_df.sparkSession, {"spark.sql.shuffle.partitions": n_tasks}
        ):
            new_listings = materialize(
                listings.filter("is_new").select("first.*"), "listings"
            )
        append_listings(
            output,
            new_listings,
            new_listings,
            label=batch_label(batch_id),
            gather=False,
        )

    with use_rocksdb_state_store(spark, state_partitions):
        return start(
            write_release_per_batch(events, output, process_batch), output, interval
        )


def _copartition_by_page(
    fetch_stream: DataFrame, pending_links: DataFrame, fetches: DataFrame, n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition incoming pages and their links by page key, salting hot keys to avoid skew."""
    n_salt_buckets = expr(
        f"ceil(count(*) * {_SALT_BUCKETS_PER_TASK} / {_PAGES_PER_TASK}) AS n_lanes"
    )
    hot_keys = materialize(
        fetches.groupBy(PAGE_KEY).agg(n_salt_buckets).filter("n_lanes > 1"),
        "busy-pages",
    )
    salted_inputs = salt_join_inputs(
        fetch_stream, pending_links, broadcast(hot_keys), ["fetch_id"], "left"
    )
    pages, links = (df.repartition(n_tasks, *PAGE_KEY, "lane") for df in salted_inputs)
    return pages, links.hint("shuffle_hash")


def _read_externally_archived_names(
    spark: SparkSession, output: str
) -> tuple[DataFrame, DataFrame]:
    """Stage the file names that other jobs have archived since the stream's last batch.

    Return those names and a stream of all names staged so far.
    """
    staging_path = f"{checkpoint_path(output)}/archived"
    releases_desc = list_releases(spark, output)[::-1]
    new_names = read_names_added_by(
        spark,
        list(
            takewhile(lambda release: not is_streaming_release(release), releases_desc)
        ),
    )
    if not (SharedPath(spark, staging_path).exists() and new_names.isEmpty()):
        new_names.write.mode("append").parquet(staging_path)
    return new_names, file_stream(spark, _UNLIMITED_FILES_PER_BATCH).schema(
        new_names.schema
    ).parquet(staging_path)


def pair_frames(
    fetch_stream: DataFrame, rules: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Pair main documents with frames fetched up to ten minutes later in the same attempt.

    Fetch ids and timestamps are buffered indefinitely in an index for later matches. Each document
    is written once and reread only when a batch contains a match for it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        deduplicated = batch_df.dropDuplicates(["fetch_id"])
        incoming, n_incoming = materialize_with_metric(
            deduplicated, "arrived", "count(*)"
        )
        buffered = prefilter(
            _PENDING_INDEX.read(spark, output), incoming, n_incoming, "url, attempt"
        )
        buffered = materialize(buffered, "earlier")
        new_fetches = incoming.join(
            buffered.select("fetch_id"), "fetch_id", "left_anti"
        )
        new_entries = new_fetches.selectExpr("* EXCEPT (html)", "string(NULL) AS held")
        matches = join_frames(new_entries, new_entries.unionByName(buffered)).union(
            join_frames(buffered, new_entries)
        )
        labels_expr = "collect_set(coalesce(main.held, frame.held))"
        matches, labels = materialize_with_metric(matches, "pairs", labels_expr)

        document_releases = (
            release
            for release in list_releases(spark, output)
            if release.label in labels
        )
        paths = [release.table_path("documents") for release in document_releases]
        documents = (
            spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*paths)
            .union(new_fetches["fetch_id", "html"])
        )
        pairs = matches
        for side in ("main", "frame"):
            side_documents = documents.toDF(f"{side}_fetch_id", f"{side}_html")
            pairs = pairs.join(
                side_documents, expr(f"{side}.fetch_id = {side}_fetch_id")
            )
        html = array("main_html", "frame_html").alias("html")
        label = batch_label(batch_id)
        tables = {
            "pairs": pairs.select(
                "main_fetch_id", "frame_fetch_id", "url", "attempt", html
            ),
            "documents": new_fetches.select("fetch_id", "html"),
            "waiting": new_entries.withColumn("held", lit(label)),
        }
        publish(output, tables, label=label, derived=_PENDING_INDEX.gathered)

    framed_fetches = filter_framed_fetches(
        fetch_stream.filter("html IS NOT NULL"), rules
    ).select(
        "fetch_id",
        "url",
        "attempt",
        "frame_no",
        "fetched_at",
        trim_document("html").alias("html"),
    )
    return start(
        write_release_per_batch(framed_fetches, output, process_batch), output, interval
    )


def read_frame_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read all pairs written by :func:`pair_frames` so far."""
    return read_appended(spark, output, "pairs", _FRAME_PAIR_SCHEMA)


def watch_fetch_health(
    fetch_stream: DataFrame,
    output: str,
    state_partitions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain fetch counts, error counts and durations per host, load method and hour.

    Each batch writes only the hourly aggregates that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish(
            output,
            {"health": batch_df},
            label=batch_label(batch_id),
            derived=_HEALTH_INDEX.gathered,
        )

    writer = write_release_per_batch(
        reports.compute_fetch_health(fetch_stream), output, process_batch
    )
    with use_rocksdb_state_store(fetch_stream.sparkSession, state_partitions):
        return start(writer.outputMode("update"), output, interval)


def read_fetch_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics written by :func:`watch_fetch_health`."""
    return _HEALTH_INDEX.read(spark, output)
