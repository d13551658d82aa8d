"""Array helpers that avoid quadratic run time on long arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bound(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    The optimizer may inline a column's definition into a lambda, re-evaluating it for every
    element. Lambda variables are never inlined.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def drop_consecutive_duplicates(values: str) -> Column:
    """Remove consecutive duplicate elements from an array."""
    return expr(
        bound("all", values, "filter(all, (one, i) -> i = 0 OR one != all[i - 1])")
    )


def sorted_distinct(values: str) -> Column:
    """Sort ascending and deduplicate. Avoids ``array_distinct``, which is quadratic on structs."""
    return drop_consecutive_duplicates(f"sort_array({values})")


def is_in_sql(value: str, numbers: Iterable[int]) -> str:
    """Build a SQL ``IN`` predicate for integers. Handles both empty and very long lists."""
    in_list = ", ".join(map(str, sorted(set(map(int, numbers)))))
    return f"{value} IN ({in_list})" if in_list else "false"
