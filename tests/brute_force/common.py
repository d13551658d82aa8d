"""Helpers for reading Parquet tables as lists of named tuples and grouping values by key."""

import functools
from collections import defaultdict, namedtuple

import pyarrow.parquet as pq


@functools.cache
def rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    row_type = namedtuple(name, table.column_names)
    return [row_type(**record) for record in table.to_pylist()]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
