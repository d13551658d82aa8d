"""Validate downloaded elements and resolve the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from landloom.functions.utm import lat_lon_validation_error
from landloom.model import ELEMENT_KEY, ELEMENT_KINDS

# Version sort key: the highest value is the latest. Version attributes in the XML are not trusted.
VERSION_COLUMNS = ["fetched_at", "file_id", "seq"]
CONTENT_COLUMNS = ["lat", "lon", "tags", "refs", "members"]


def audit_documents(parsed: DataFrame) -> DataFrame:
    """Return each file's parse status, size and element counts by kind."""
    return parsed.groupBy("file_id").agg(
        expr("IF(bool_and(well_formed), 'ok', 'malformed') AS status"),
        F.max("n_bytes").alias("n_bytes"),
        *(
            expr(f"count_if(osm_element = '{kind}') AS n_{kind}s")
            for kind in ELEMENT_KINDS
        ),
    )


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add the ``reason`` a file or element cannot be loaded, or null if it is valid."""
    has_invalid_children = f"""
        (osm_element = 'way' AND (size(refs) = 0 OR exists(refs, ref -> ref IS NULL)))
        OR exists(members, member -> member.ref IS NULL OR (member.kind IN {ELEMENT_KINDS}) IS NOT TRUE)"""
    reason = (
        when(expr("osm_element IS NULL"), expr("IF(well_formed, NULL, 'malformed')"))
        .when(expr("osm_id IS NULL"), "bad_id")
        .when(
            expr("osm_element = 'node'") & lat_lon_validation_error().isNotNull(),
            "bad_coordinate",
        )
        .when(expr(has_invalid_children), "bad_children")
    )
    return parsed.withColumn("reason", reason)


def filter_usable(validated: DataFrame) -> DataFrame:
    """Return the element records that passed validation."""
    elements = validated.filter("osm_element IS NOT NULL AND reason IS NULL")
    return elements.select(*ELEMENT_KEY, *VERSION_COLUMNS, *CONTENT_COLUMNS)


def filter_quarantined(validated: DataFrame) -> DataFrame:
    """Return malformed files and invalid elements with their file id and rejection reason."""
    return validated.filter("reason IS NOT NULL").select(
        "file_id", "seq", *ELEMENT_KEY, "reason"
    )


def get_latest_versions(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the full latest record for each combination of element key and ``extra_keys``."""
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    value_cols = records.drop(*ELEMENT_KEY, *extra_keys).columns
    return records.groupBy(*ELEMENT_KEY, *extra_keys).agg(
        *(expr(f"max_by({name}, {version}) AS {name}") for name in value_cols)
    )


def drop_superseded(validated: DataFrame, per_file: bool = False) -> DataFrame:
    """Drop valid records superseded by a later version, globally or within each file."""
    dedup_scope = f"array({'file_id' if per_file else ''})"
    extra_key = f"IF(osm_element IS NULL OR reason IS NOT NULL, array(file_id, seq), {dedup_scope}) AS apart"
    keyed_records = validated.selectExpr(
        *ELEMENT_KEY, *VERSION_COLUMNS, *CONTENT_COLUMNS, "reason", extra_key
    )
    return get_latest_versions(keyed_records, "apart").drop("apart")


def filter_newer_versions(elements: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the elements that are missing from ``existing`` or newer than their version in it."""
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    existing_versions = existing.join(elements, ELEMENT_KEY, "left_semi").selectExpr(
        *ELEMENT_KEY, f"{version} AS rival"
    )
    joined = elements.join(existing_versions, ELEMENT_KEY, "left")
    return joined.filter(f"rival IS NULL OR {version} > rival").drop("rival")


def with_version_status(validated: DataFrame) -> DataFrame:
    """Return each element record's ``status``: rejection reason, ``current`` or ``superseded``."""
    record_key = ["file_id", "osm_element", "seq"]
    current = get_latest_versions(filter_usable(validated)).selectExpr(
        *record_key, "'current' AS status"
    )
    return (
        validated.filter("osm_element IS NOT NULL")
        .join(current, record_key, "left")
        .selectExpr(
            *record_key, "osm_id", "coalesce(reason, status, 'superseded') AS status"
        )
    )
