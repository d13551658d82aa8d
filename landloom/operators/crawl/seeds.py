"""Generate seed URLs, the search result pages that form the initial crawl frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from landloom.functions.urls import page_number, url_host
from landloom.operators.ranking import number_rows

_PLACEHOLDER_PATTERN = r"r'\{([^{}]*)\}'"
_URLS_PER_SLICE = 10_000


def _validate_templates(templates: DataFrame) -> DataFrame:
    return templates.selectExpr(
        "template_id",
        "url_template",
        "coalesce(params, array()) AS params",
        f"regexp_extract_all(url_template, {_PLACEHOLDER_PATTERN}) AS slots",
    ).selectExpr(
        "*",
        """CASE WHEN size(array_except(slots, params.name)) > 0 THEN 'unknown_placeholder'
                WHEN exists(params, param -> size(param.choices) = 0) THEN 'no_choices'
           END AS reason""",
    )


def find_invalid_templates(templates: DataFrame) -> DataFrame:
    """Return the templates that produce no URLs, along with the ``reason``."""
    invalid_templates = _validate_templates(templates).filter("reason IS NOT NULL")
    return invalid_templates.select("template_id", "url_template", "reason")


def expand_templates(templates: DataFrame) -> DataFrame:
    """Expand templates into distinct ``seed_url`` rows over the Cartesian product of their choices.

    Each combination has an index whose mixed-radix digits select one choice per parameter. Index
    ranges are repartitioned across all cores, so even a single large template expands in parallel.
    """
    choice_sql = (
        "axes[axis].choices[int(number DIV strides[axis] % size(axes[axis].choices))]"
    )
    url_parts_sql = (
        f"zip_with(texts, slot_axes, (text, axis) -> concat_ws('', text, {choice_sql}))"
    )
    return (
        _validate_templates(templates)
        .filter("reason IS NULL")
        .selectExpr(
            "template_id",
            "slots",
            f"split(url_template, {_PLACEHOLDER_PATTERN}) AS texts",
            """transform(filter(params, param -> array_contains(slots, param.name)), param ->
                   struct(param.name, array_distinct(param.choices) AS choices)) AS axes""",
        )
        .selectExpr(
            "* EXCEPT (slots)",
            "transform(slots, name -> int(array_position(axes.name, name)) - 1) AS slot_axes",
            """aggregate(axes, array(1L), (steps, axis) ->
                   steps || array(element_at(steps, -1) * size(axis.choices))) AS strides""",
        )
        .selectExpr("*", "element_at(strides, -1) AS total")
        .selectExpr(
            "*", f"explode(sequence(0L, total - 1, {_URLS_PER_SLICE})) AS start"
        )
        .repartition(
            templates.sparkSession.sparkContext.defaultParallelism,
            "template_id",
            "start",
        )
        .selectExpr("*", f"least(start + {_URLS_PER_SLICE}, total) AS stop")
        .selectExpr("*", "explode(sequence(start, stop - 1)) AS number")
        .groupBy(
            expr(
                rf"regexp_replace(array_join({url_parts_sql}, ''), r'\s+', '') AS seed_url"
            )
        )
        .agg(F.min("template_id").alias("template_id"))
        .withColumns({"host": url_host("seed_url"), "page_no": page_number("seed_url")})
    )


def shuffle_seeds(seeds: DataFrame, salt: str = "") -> DataFrame:
    """Add a 1-based pseudorandom ``crawl_rank`` that is deterministic for given seeds and salt."""
    hashed_seeds = seeds.withColumn("lot", xxhash64(lit(salt), "seed_url"))
    return number_rows(hashed_seeds, ["lot", "seed_url"], "crawl_rank").rows.drop("lot")
