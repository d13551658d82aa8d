"""Explicit schemas for the tables that jobs read; schema inference is never used."""

POINT = "struct<x:double,y:double>"
LINE = f"array<{POINT}>"
MULTI_LINE = f"array<{LINE}>"
# A polygon is a list of closed rings: its anticlockwise shell, then its clockwise holes.
MULTI_POLYGON = f"array<{MULTI_LINE}>"

TAGS = "array<struct<k:string,v:string>>"
MEMBERS = "array<struct<kind:string,ref:bigint,role:string>>"

COORDINATE = "decimal(12,4)"
MEASURE = "decimal(32,6)"

INPUT_TABLES = {
    "map_files": "file_id bigint, fetched_at timestamp_ntz, xml string",
    "source_elements": (
        "osm_id bigint, osm_element string, lat double, lon double, "
        f"tags {TAGS}, refs array<bigint>, members {MEMBERS}"
    ),
    "map_nodes": "node_id bigint, x double, y double",
    "map_way_nodes": "way_id bigint, pos int, node_id bigint",
    "map_members": "rel_id bigint, osm_id bigint, osm_element string, pos int, osm_role string",
    "map_tags": "osm_id bigint, osm_element string, tag_key string, tag_value string",
    "map_catalog": "featureclass string, feature string",
    "grid_points": (
        "point_id bigint, easting double, northing double, zone_number int, "
        "zone_letter string, northern boolean"
    ),
    "site_rules": (
        "host string, site string, link_pattern string, load_via string, iframe_selector string"
    ),
    "search_templates": (
        "template_id bigint, url_template string, "
        "params array<struct<name:string,choices:array<string>>>"
    ),
    "page_fetches": (
        "fetch_id bigint, url string, load_via string, attempt int, frame_no int, html string, "
        "error string, fetched_at timestamp_ntz, elapsed_s double"
    ),
    "listing_files": "file_name string, body string",
}

# Identifies the source file, and the occurrence within it, of each streamed element's rows.
VERSIONS = "osm_element string, osm_id bigint, fetched_at timestamp_ntz, file_id bigint, seq int"

# Per-file snapshots of each element's base-table rows; see ``operators.maps.history``.
STATES = (
    "osm_element string, osm_id bigint, fetched_at timestamp_ntz, file_id bigint, "
    "base_table string, x double, y double, pos int, ref_element string, ref_id bigint, "
    "osm_role string, tag_key string, tag_value string"
)

HISTORY = (
    "osm_element string, osm_id bigint, file_id bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, x double, y double, old_x double, old_y double, refs_added bigint, "
    "refs_removed bigint, tags_added bigint, tags_removed bigint"
)

_LAYER_ROW = (
    "osm_element string, osm_id bigint, tag_key string, tag_value string, osm_role string, "
    "min_x double, min_y double, max_x double, max_y double, srid int"
)

LAYER_TABLES = {
    "points": (
        f"{_LAYER_ROW}, pos int, node_id bigint, point_x {COORDINATE}, point_y {COORDINATE}, "
        f"geometry {POINT}"
    ),
    "lines": f"{_LAYER_ROW}, n_parts int, geo_len {MEASURE}, geometry {MULTI_LINE}",
    "polygons": (
        f"{_LAYER_ROW}, built_from string, geo_len {MEASURE}, geo_area {MEASURE}, "
        f"geom_issue string, geometry {MULTI_POLYGON}"
    ),
}

# The six fields of an archived listing, in write order.
LISTING_RECORD = {
    "base_url": "string",
    "html": "array<string>",
    "page_id": "string",
    "seed_url": "string",
    "timestamp": "string",
    "url": "string",
}
