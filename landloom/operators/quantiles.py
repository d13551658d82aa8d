"""Compute approximate and exact quantiles without collecting a group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from landloom.operators.ranking import number_rows

PERCENTILES = (50, 90, 99)

# The rank error of an estimate is at most the group size divided by this value.
_ACCURACY = 10_000


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    suffix: str = "",
) -> DataFrame:
    """Return the non-null count and approximate ``p50``, ``p90`` and ``p99`` for each group.

    Groups in which ``value_col`` is always null are omitted.
    """
    probabilities = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile}{suffix}"
        for i, percentile in enumerate(PERCENTILES)
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            count(value_col).alias(count_col),
            expr(
                f"percentile_approx({value_col}, array({probabilities}), {_ACCURACY}) AS quantiles"
            ),
        )
        .filter(f"{count_col} > 0")
        .selectExpr(*group_cols, count_col, *quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's size ``n`` and a linearly interpolated quantile column per probability.

    Rows are numbered by one distributed sort, with the unique ``id_col`` breaking ties. Only rows
    at the target ranks are aggregated, so no task has to hold all of a group's values.
    """
    numbered = number_rows(
        df.select(*group_cols, value_col, id_col),
        [*group_cols, value_col, id_col],
        "serial",
    ).rows
    groups = numbered.groupBy(*group_cols).agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    quantile_specs = [
        struct(lit(name), lit(float(probability)))
        for name, probability in probabilities.items()
    ]
    target_ranks = groups.select(
        "first", "n", inline(array(*quantile_specs)).alias("name", "share")
    )
    target_ranks = target_ranks.withColumn("place", expr("share * (n - 1)")).withColumn(
        "serial", expr("explode(array(first + floor(place), first + ceil(place)))")
    )

    def interpolate_quantile(name: str) -> Column:
        matches_name = col("name") == name
        low = F.min(when(matches_name, col(value_col)))
        high = F.max(when(matches_name, col(value_col)))
        return (low + (high - low) * F.min(when(matches_name, col("place") % 1))).alias(
            name
        )

    grouped_bounds = target_ranks.join(numbered, "serial").groupBy(*group_cols, "n")
    return grouped_bounds.agg(*map(interpolate_quantile, probabilities))
