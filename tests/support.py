"""Helpers for building small test tables and comparing results."""

import contextlib
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.sources.schemas import INPUT_TABLES


def timestamp_at(minutes):
    """Return a timestamp ``minutes`` after the start of a Central European DST gap (2:00 to 3:00)."""
    return datetime(2024, 3, 31, 2) + timedelta(minutes=minutes)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, given a DDL schema or an input table name."""
    fields = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))


def frame(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def write_table(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def plain(value):
    """Convert tables, structs and lists to nested tuples, and decimals to floats."""
    if isinstance(value, DataFrame):
        value = value.toArrow()
    if isinstance(value, pa.Table):
        value = value.to_pylist()
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return float(value) if isinstance(value, Decimal) else value


def _is_close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=2e-6)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, allowing for rounding differences in floats."""
    actual = plain(actual)
    expected = plain(
        expected if isinstance(expected, (DataFrame, pa.Table)) else list(expected)
    )
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [row[i] or 0 for i in sorted(float_indices)]

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [
        (row, expected_row)
        for row, expected_row in pairs
        if not _is_close(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first got, wanted: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_same_map_tables(tables, expected):
    """Assert that the base map tables match the brute-force reference."""
    assert_same_rows(
        tables.nodes, [(node_id, *coords) for node_id, coords in expected.nodes.items()]
    )
    for table, rows in zip(tables[1:], expected[1:]):
        assert_same_rows(table, rows)


def collect_plan_metrics(df, node_prefix, metric_name):
    """Execute ``df`` and return a metric for each plan node whose name starts with ``node_prefix``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def flatten_plan(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return flatten_plan(plan.plan())
        children = (plan.children().apply(n) for n in range(plan.children().size()))
        return [plan, *(node for child in children for node in flatten_plan(child))]

    matches = (
        node
        for node in flatten_plan(execution.executedPlan())
        if node.nodeName().startswith(node_prefix)
    )
    return [node.metrics().apply(metric_name).value() for node in matches]


@contextlib.contextmanager
def unreadable(files):
    """Temporarily overwrite files with zeros so that any attempt to parse them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def local(release):
    return Path(release.path.removeprefix("file:"))
