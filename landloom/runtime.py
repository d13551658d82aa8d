"""Spark session setup and execution utilities shared by all jobs."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
)

from landloom.sources.paths import SharedPath

# Row limit for explicitly broadcasting a narrow table whose row count is known.
MAX_BROADCAST_ROWS = 2_000_000

# Larger key sets are broadcast as a Bloom filter of at most this many 64-bit words.
BLOOM_WORDS = 2_000_003

# Default value of spark.sql.files.openCostInBytes. Spark does not split smaller files.
_SMALLEST_SPLIT_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[str | None, str] = {}
_job_tables: ContextVar[list[SharedPath] | None] = ContextVar(
    "job_tables", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("landloom")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir`` that lasts as long as this process."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = _create_scratch_root(spark, checkpoint_dir)
    return f"{_scratch_roots[checkpoint_dir]}/{purpose}-{uuid.uuid4().hex[:12]}"


def _create_scratch_root(spark: SparkSession, shared: str | None) -> str:
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared = f"file://{tempfile.gettempdir()}"
    root = f"{shared.rstrip('/')}/landloom-{uuid.uuid4().hex}"
    SharedPath(spark, root).create_temporary_folder()
    return root


@contextlib.contextmanager
def tidying_up() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Also usable as a decorator."""
    table_paths: list[SharedPath] = []
    token = _job_tables.set(table_paths)
    try:
        yield
    finally:
        _job_tables.reset(token)
        for path in table_paths:
            path.remove()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read the result back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    if (table_paths := _job_tables.get()) is not None:
        table_paths.append(SharedPath(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, purpose: str, metric: str
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the SQL aggregate ``metric`` in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, expr(f"{metric} AS metric")), purpose)
    return table, observation.get["metric"]


@contextlib.contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables.

    Shuffle cleanup is enabled during the call, so Spark deletes each step's shuffle files once
    its table is written. By default they remain until garbage collection and accumulate on
    executor disks during long jobs.
    """
    caller_context = copy_context()
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF), tidying_up():
        return caller_context.run(materialize, build(), purpose)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    # Each thread needs its own copy of the caller's job group and other local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def arrow_batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a function over Arrow arrays as a Spark column function.

    The UDF is recreated on each call because a cached UDF stays bound to its first session.
    """

    def decorator(func: Callable) -> Callable[..., Column]:
        @functools.wraps(func)
        def wrapper(*columns: Column | str) -> Column:
            return arrow_udf(func, return_type)(*columns)

        return wrapper

    return decorator


def repartition_for_parsing(
    rows: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive parsing if the input ``scan`` is too small to use all cores.

    Markup compresses so well that a few megabytes, which Spark reads in one task, take seconds to
    parse. Larger scans have enough splits and are not shuffled. Already repartitioned inputs are
    also left unchanged, such as files read by name, for which Spark has no size statistics.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    plan = (rows if scan is None else scan)._jdf.queryExecution().analyzed()
    patterns = getattr(spark._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern")
    if plan.containsPattern(patterns.REPARTITION_OPERATION()):
        return rows
    n_bytes = plan.stats().sizeInBytes()
    return (
        rows.repartition(n_cores)
        if 2 * n_bytes < n_cores * _SMALLEST_SPLIT_BYTES
        else rows
    )


def compute_task_count(spark: SparkSession, n_rows: int, per_task: int) -> int:
    """Return the task count for at most ``per_task`` rows each, with at least one task per core."""
    return max(-(-n_rows // per_task), spark.sparkContext.defaultParallelism)


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows``; very large if a size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below this projection.

    Predicate pushdown inlines column expressions into the filter, which would repeat expensive
    parsing for every reference. A generator acts as an optimization barrier.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def broadcast_if_small(rows: DataFrame, n_values: int) -> DataFrame:
    """Broadcast a narrow table if ``n_values`` does not exceed ``MAX_BROADCAST_ROWS``."""
    return broadcast(rows) if n_values <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate that has one row per key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. The extra join key prevents the join from reusing the aggregate's partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"hash({', '.join(join_keys)}) AS key_hash"
    left = rows.selectExpr("*", key_hash)
    right = lookup.selectExpr("*", key_hash)
    return left.join(right, [*join_keys, "key_hash"], how).drop("key_hash")


def salt_join_inputs(
    skewed: DataFrame,
    shared: DataFrame,
    salt_counts: DataFrame,
    hash_columns: Sequence[str],
    how: str = "inner",
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``lane``, to both join inputs to spread hot keys across tasks.

    ``salt_counts`` holds the join keys and their number of salt values, ``n_lanes``. Each row of
    ``skewed`` gets one salt from a hash of ``hash_columns``; each ``shared`` row is replicated for
    every salt. Keys missing from ``salt_counts`` are dropped, or get one salt with ``how="left"``.
    """
    join_keys = salt_counts.drop("n_lanes").columns
    salt_count_expr = "nvl(n_lanes, 1L)"

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return join_lookup(rows, salt_counts, join_keys, how).selectExpr(
            "* EXCEPT (n_lanes)", f"{salt_expr} lane"
        )

    row_salt = f"pmod(xxhash64({', '.join(hash_columns)}), {salt_count_expr})"
    all_salts = f"sequence(0L, {salt_count_expr} - 1)"
    return add_salt(skewed, row_salt), add_salt(shared, f"explode({all_salts})")


def _build_key_filter(
    keys: DataFrame, n_keys: int, on: str
) -> tuple[DataFrame, Callable]:
    """Return a size-bounded broadcast table and a predicate that matches key hashes against it.

    The table holds the key hashes or, above ``MAX_BROADCAST_ROWS`` keys, a blocked Bloom filter
    in which each key sets three bits of one word.
    """
    hashes = keys.selectExpr(f"xxhash64({on}) AS wanted_hash")
    if n_keys <= MAX_BROADCAST_ROWS:
        return broadcast(hashes), lambda probe_hash: probe_hash == col("wanted_hash")

    def get_word_index(key_hash: Column) -> Column:
        return pmod(key_hash, lit(BLOOM_WORDS))

    def get_bitmask(key_hash: Column) -> Column:
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63) for shift in (40, 46, 52)
        )
        masks = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        return functools.reduce(lambda left, right: left.bitwiseOR(right), masks)

    hash_column = col("wanted_hash")
    by_word = hashes.withColumn("wanted_word", get_word_index(hash_column)).groupBy(
        "wanted_word"
    )
    bloom_filter = by_word.agg(bit_or(get_bitmask(hash_column)).alias("wanted_bits"))
    return broadcast(bloom_filter), lambda probe_hash: (
        get_word_index(probe_hash) == col("wanted_word")
    ) & (get_bitmask(probe_hash).bitwiseAND(bitwise_not("wanted_bits")) == 0)


def flag_candidate_rows(
    wide_rows: DataFrame, keys: DataFrame, n_keys: int, on: str
) -> DataFrame:
    """Add a ``may_be_wanted`` flag without shuffling the wide rows.

    Every row that matches ``keys`` is flagged, but false positives are possible. The flag is only
    an optimization and must be followed by an exact join.
    """
    key_filter, predicate = _build_key_filter(keys, n_keys, on)
    is_candidate = key_filter.filter(predicate(col("own_hash").outer())).exists()
    hashed = wide_rows.selectExpr("*", f"xxhash64({on}) AS own_hash")
    return hashed.withColumn("may_be_wanted", is_candidate).drop("own_hash")


def prefilter(wide_rows: DataFrame, keys: DataFrame, n_keys: int, on: str) -> DataFrame:
    """Filter out, in the scan stage, the rows that :func:`flag_candidate_rows` would not flag."""
    key_filter, predicate = _build_key_filter(keys, n_keys, on)
    return wide_rows.join(key_filter, predicate(expr(f"xxhash64({on})")), "left_semi")
