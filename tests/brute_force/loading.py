"""Reference queries for downloads, base tables, extracts and coordinates. Each takes the data folder."""

import functools
import itertools
import math
import re
from collections import Counter, namedtuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force import mercator, plane
from tests.brute_force.common import group_by_key, rows

KINDS = ("node", "way", "relation")
REGION = 12.0791287135, 46.9442948152, 13.993706353, 48.0379534738

Element = namedtuple(
    "Element", "kind id lat lon tags refs members version", defaults=[None]
)
Tables = namedtuple("Tables", "nodes way_nodes members tags")


def _children(parent, name):
    return [child for child in parent.childNodes if child.nodeName == name]


def _get_text_attribute(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


def _get_int_attribute(element, name):
    text = element.getAttribute(name)
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63
        else None
    )


def _get_float_attribute(element, name):
    text = element.getAttribute(name)
    return float(text) if re.fullmatch(r"[+-]?[0-9.]+(e-?[0-9]+)?", text) else None


@functools.cache
def _documents(folder):
    documents = {}
    for file in rows(folder, "map_files"):
        try:
            root = minidom.parseString(file.xml or "").documentElement
        except ExpatError:
            continue
        documents[file.file_id] = [
            Element(
                kind,
                _get_int_attribute(e, "id"),
                _get_float_attribute(e, "lat"),
                _get_float_attribute(e, "lon"),
                [
                    (_get_text_attribute(tag, "k"), _get_text_attribute(tag, "v"))
                    for tag in _children(e, "tag")
                ],
                [
                    _get_int_attribute(nd, "ref")
                    for nd in _children(e, "nd")
                    if kind == "way"
                ],
                [
                    (
                        _get_text_attribute(member, "type"),
                        _get_int_attribute(member, "ref"),
                        _get_text_attribute(member, "role"),
                    )
                    for member in _children(e, "member")
                    if kind == "relation"
                ],
                (file.fetched_at, file.file_id, seq),
            )
            for kind in KINDS
            for seq, e in enumerate(_children(root, kind), 1)
        ]
    return documents


def _occurrences(folder, kind=None):
    return [
        e
        for elements in _documents(folder).values()
        for e in elements
        if kind in (None, e.kind)
    ]


def _get_child_refs(e):
    return [("node", ref) for ref in e.refs] + [
        (kind, ref) for kind, ref, _ in e.members
    ]


def _get_validation_error(e):
    if e.id is None:
        return "bad_id"
    if e.kind == "node" and not mercator.is_in_utm_range(e.lat, e.lon):
        return "bad_coordinate"
    has_invalid_ref = any(
        kind not in KINDS or ref is None for kind, ref in _get_child_refs(e)
    )
    return (
        "bad_children" if has_invalid_ref or (e.kind == "way" and not e.refs) else None
    )


@functools.cache
def current(folder):
    valid_elements = (e for e in _occurrences(folder) if not _get_validation_error(e))
    return {(e.kind, e.id): e for e in sorted(valid_elements, key=lambda e: e.version)}


def _position(e):
    has_position = e.kind == "node" and mercator.is_in_utm_range(e.lat, e.lon)
    return mercator.to_metres(e.lat, e.lon) if has_position else (None, None)


def flatten_elements(elements):
    tables = Tables({}, set(), set(), set())
    for e in elements.values():
        if e.kind == "node":
            tables.nodes[e.id] = _position(e)
        tables.way_nodes.update((e.id, pos, ref) for pos, ref in enumerate(e.refs, 1))
        member_counts = Counter()
        for kind, ref, role in e.members:
            member_counts[kind, role or ""] += 1
            tables.members.add(
                (e.id, ref, kind, member_counts[kind, role or ""], role or "")
            )
        tables.tags.update((e.id, e.kind, *tag) for tag in e.tags)
    return tables


@functools.cache
def downloaded(folder):
    return flatten_elements(current(folder))


@functools.cache
def stored(folder):
    return Tables(
        {node: (x, y) for node, x, y in rows(folder, "map_nodes")},
        set(rows(folder, "map_way_nodes")),
        {
            (*member[:4], member.osm_role or "")
            for member in rows(folder, "map_members")
        },
        set(rows(folder, "map_tags")),
    )


@functools.cache
def merged(folder):
    return _upsert_elements(stored(folder), current(folder))


def updated(folder):
    fetched = _with_children(_read_source(folder), _find_gaps(merged(folder)))
    return _upsert_elements(
        merged(folder),
        {
            k: e
            for k, e in elements_with_valid_coordinates(folder).items()
            if k in fetched
        },
    )


def elements_with_valid_coordinates(folder):
    return {
        k: e
        for k, e in _read_source(folder).items()
        if _get_validation_error(e) != "bad_coordinate"
    }


def _upsert_elements(existing, updates):
    incoming = flatten_elements(updates)
    return Tables(
        existing.nodes | incoming.nodes,
        {row for row in existing.way_nodes if ("way", row[0]) not in updates}
        | incoming.way_nodes,
        {row for row in existing.members if ("relation", row[0]) not in updates}
        | incoming.members,
        {row for row in existing.tags if (row[1], row[0]) not in updates}
        | incoming.tags,
    )


def _count_children(tables):
    way_counts = Counter(("way", row[0]) for row in tables.way_nodes)
    return way_counts + Counter(("relation", row[0]) for row in tables.members)


def loaded_element_keys(tables):
    return {("node", node) for node in tables.nodes} | set(_count_children(tables))


def _find_gaps(tables):
    references = {(("node", node), ("way", way)) for way, _, node in tables.way_nodes}
    references |= {
        ((kind, ref), ("relation", rel)) for rel, ref, kind, *_ in tables.members
    }
    loaded_keys = loaded_element_keys(tables)
    return group_by_key(
        (child, parent[0]) for child, parent in references if child not in loaded_keys
    )


def scan_nodes(folder):
    return [
        (*e.version[1:], e.id, e.lat, e.lon, e.tags)
        for e in _occurrences(folder, "node")
    ]


def scan_ways(folder):
    for e in _occurrences(folder, "way"):
        endpoints = {*e.refs[:1], *e.refs[-1:]}
        geometry_type = (
            None
            if None in endpoints
            else {1: "POLYGON", 2: "LINESTRING"}.get(len(endpoints))
        )
        yield *e.version[1:], e.id, e.refs, geometry_type, e.tags


def scan_relations(folder):
    return [
        (*e.version[1:], e.id, e.members, e.tags)
        for e in _occurrences(folder, "relation")
    ]


def audit_map_files(folder):
    for file_id, _, xml in rows(folder, "map_files"):
        counts = Counter(e.kind for e in _documents(folder).get(file_id, []))
        status = "ok" if file_id in _documents(folder) else "malformed"
        yield file_id, status, None if xml is None else len(xml.encode()), *(
            counts[k] for k in KINDS
        )


def resolve_element_versions(folder):
    for e in _occurrences(folder):
        status = _get_validation_error(e) or (
            "current" if current(folder)[e.kind, e.id] is e else "superseded"
        )
        yield e.version[1], e.kind, e.version[2], e.id, status


def load_map_files(folder):
    tables, null = downloaded(folder), None
    for node, (x, y) in tables.nodes.items():
        yield "nodes", "node", node, x, y, null, null, null, null, null, null
    for way, pos, node in tables.way_nodes:
        yield "way_nodes", "way", way, null, null, pos, "node", node, null, null, null
    for rel, ref, kind, pos, role in tables.members:
        yield "members", "relation", rel, null, null, pos, kind, ref, role, null, null
    for element_id, kind, key, value in tables.tags:
        yield "tags", kind, element_id, null, null, null, null, null, null, key, value


def merge_map_files(folder):
    old = stored(folder)
    new = merged(folder)
    incoming = current(folder)
    existing_keys = loaded_element_keys(old) | {
        (kind, element_id) for element_id, kind, *_ in old.tags
    }
    n_refs = _count_children(new)
    n_tags = Counter((kind, element_id) for element_id, kind, *_ in new.tags)
    for key in existing_keys | set(incoming):
        action = (
            "kept"
            if key not in incoming
            else "replaced" if key in existing_keys else "inserted"
        )
        position = new.nodes.get(key[1] if key[0] == "node" else None, (None, None))
        yield *key, action, *position, n_refs[key], n_tags[key]


def upsert_nodes(folder):
    existing_nodes = stored(folder).nodes
    for node, position in merged(folder).nodes.items():
        if e := current(folder).get(("node", node)):
            action = "updated" if node in existing_nodes else "inserted"
            yield node, *position, action, e.version[1], *existing_nodes.get(
                node, (None, None)
            )
        else:
            yield node, *position, "kept", None, None, None


def upsert_way_nodes(folder):
    for row in merged(folder).way_nodes:
        e = current(folder).get(("way", row[0]))
        yield *row, e and e.version[1]


def stream_map_ingest(folder):
    for key, e in current(folder).items():
        yield *key, e.version[1], *_position(e), len(_get_child_refs(e)), len(
            set(e.tags)
        )


def map_change_history(folder):
    def index_by_element(tables):
        refs = [(("way", row[0]), row) for row in tables.way_nodes]
        refs += [(("relation", row[0]), row) for row in tables.members]
        positions = {
            ("node", node): position for node, position in tables.nodes.items()
        }
        return (
            positions,
            group_by_key(refs),
            group_by_key(((row[1], row[0]), row) for row in tables.tags),
        )

    def get_state(name, positions, refs, tags):
        return (
            positions.get(name, (None, None)),
            set(refs.get(name, [])),
            set(tags.get(name, [])),
        )

    valid_elements = sorted(
        (e for e in _occurrences(folder) if not _get_validation_error(e)),
        key=lambda e: e.version,
    )
    initial_states = index_by_element(stored(folder))
    for key, occurrences in group_by_key(
        ((e.kind, e.id), e) for e in valid_elements
    ).items():
        old, changes = get_state(key, *initial_states), []
        for (fetched_at, file_id), e in {e.version[:2]: e for e in occurrences}.items():
            new = get_state(key, *index_by_element(flatten_elements({key: e})))
            if new != old:
                diff_counts = [
                    len(a[i] - b[i])
                    for i in (1, 2)
                    for a, b in ((new, old), (old, new))
                ]
                changes.append((file_id, fetched_at, *new[0], *old[0], *diff_counts))
            old = new
        for change, valid_to in zip(
            changes, [*(next_change[1] for next_change in changes[1:]), None]
        ):
            yield *key, *change[:2], valid_to, *change[2:]


def stream_missing_elements(folder):
    previously_missing = _find_gaps(stored(folder))
    for key, parent_kinds in _find_gaps(merged(folder)).items():
        yield *key, parent_kinds.count("way"), parent_kinds.count(
            "relation"
        ), key not in previously_missing


@functools.cache
def _read_source(folder):
    return {
        (e.osm_element, e.osm_id): Element(
            e.osm_element,
            e.osm_id,
            e.lat,
            e.lon,
            [tuple(tag.values()) for tag in e.tags or []],
            e.refs or [],
            [tuple(member.values()) for member in e.members or []],
        )
        for e in rows(folder, "source_elements")
    }


def _lines(source, e):
    """Return an element's coordinates for bounding box tests, as one line per node or way."""
    children = [
        source[key]
        for key in _get_child_refs(e)
        if key in source and key[0] != "relation"
    ]
    if e.kind == "relation":
        return [line for child in children for line in _lines(source, child)]
    points = [(node.lon, node.lat) for node in (children if e.kind == "way" else [e])]
    return [
        tuple(
            point for point in points if None not in point and math.isfinite(sum(point))
        )
    ]


def _intersects_box(line, left, bottom, right, top):
    if any(left <= x <= right and bottom <= y <= top for x, y in line):
        return True
    box_ring = (
        (left, bottom),
        (right, bottom),
        (right, top),
        (left, top),
        (left, bottom),
    )
    segment_pairs = itertools.product(
        *(itertools.pairwise(plane.exact(points)) for points in (line, box_ring))
    )
    return any(plane.intersection_points(*a, *b) for a, b in segment_pairs)


def _select_elements(source, *tag, box=REGION):
    tagged = (
        e
        for e in source.values()
        if any(element_tag[: len(tag)] == tag for element_tag in e.tags)
    )
    return {
        (e.kind, e.id)
        for e in tagged
        if any(_intersects_box(line, *box) for line in _lines(source, e))
    }


@functools.cache
def _tiles_of(line):
    def find_tiles(left, bottom, right, top):
        """Recursively bisect a tile range to find the tiles that the line intersects."""
        if not _intersects_box(line, left / 4, bottom / 4, right / 4, top / 4):
            return set()
        if right - left > 1:
            middle = (left + right) // 2
            return find_tiles(left, bottom, middle, top) | find_tiles(
                middle, bottom, right, top
            )
        if top - bottom > 1:
            middle = (bottom + top) // 2
            return find_tiles(left, bottom, right, middle) | find_tiles(
                left, middle, right, top
            )
        return {(left, bottom)}

    lower = [
        max(math.floor(4 * min(coords)) - 1, -limit)
        for coords, limit in zip(zip(*line), (720, 360))
    ]
    upper = [
        min(math.floor(4 * max(coords)) + 1, limit)
        for coords, limit in zip(zip(*line), (720, 360))
    ]
    return (
        find_tiles(*lower, *upper)
        if line and lower[0] < upper[0] and lower[1] < upper[1]
        else set()
    )


def split_source_into_tiles(folder):
    source = _read_source(folder)
    keys_by_tile = group_by_key(
        (tile, key)
        for key, e in source.items()
        for tile in set().union(*map(_tiles_of, _lines(source, e)))
    )
    tiles_by_key = group_by_key(
        (key, (tile, key in element_keys))
        for tile, element_keys in zip(keys_by_tile, map(set, keys_by_tile.values()))
        for key in _with_children(source, element_keys)
    )
    for key, e in source.items():
        for tile, is_inside in tiles_by_key.get(key, [((None, None), False)]):
            yield *tile, *key, is_inside, len(_get_child_refs(e)), len(set(e.tags))


def stages_in_box(folder, key, box):
    return [
        (*element_key, stage)
        for element_key, stage in _expand_selection(
            _read_source(folder), key, box
        ).items()
    ]


def fetched_with_children(folder, element_keys):
    return [
        (*key, key not in element_keys)
        for key in _with_children(_read_source(folder), element_keys)
    ]


def _with_children(source, element_keys):
    resolved_keys = set(element_keys) & set(source)
    for _ in ("members", "their nodes"):
        child_keys = {
            child for key in resolved_keys for child in _get_child_refs(source[key])
        }
        resolved_keys |= {
            child for child in child_keys if child in source and child[0] != "relation"
        }
    return resolved_keys


def _expand_selection(source, key, box=REGION):
    selected = _select_elements(source, key, box=box)
    lookup_keys, parents = {
        element_key for element_key in selected if element_key[0] != "relation"
    }, set()
    for kind in ("way", "relation"):
        parents |= {
            k
            for k, e in source.items()
            if e.kind == kind and lookup_keys.intersection(_get_child_refs(e))
        }
        lookup_keys |= parents
    stages = dict.fromkeys(_with_children(source, parents), "child")
    return (
        stages | dict.fromkeys(parents, "parent") | dict.fromkeys(selected, "selected")
    )


def _backfill_once(source, loaded_keys):
    missing_keys = {
        child for key in loaded_keys for child in _get_child_refs(source[key])
    } - set(loaded_keys)
    return set(loaded_keys) | _with_children(source, missing_keys)


def select_by_tag_bbox(folder):
    for tag_filter in ("public_transport", "building=yes"):
        yield from (
            (tag_filter, *key)
            for key in _select_elements(_read_source(folder), *tag_filter.split("="))
        )


def expand_selection(folder):
    return [
        (*key, stage)
        for key, stage in _expand_selection(
            _read_source(folder), "public_transport"
        ).items()
    ]


def extract_region(folder):
    source = _read_source(folder)
    stages = _expand_selection(source, "public_transport")
    for key in _backfill_once(source, stages):
        e = source[key]
        yield *key, stages.get(key, "backfilled"), *_position(e), len(
            _get_child_refs(e)
        ), len(set(e.tags))


def multi_filter_extract(folder):
    tag_keys = """aerialway amenity busway highway leisure office public_transport railway shop sport
              tourism"""
    selections = {
        tag_key: _expand_selection(_read_source(folder), tag_key)
        for tag_key in tag_keys.split()
    }
    for key in _backfill_once(_read_source(folder), set().union(*selections.values())):
        stages = {
            tag_key: selection[key]
            for tag_key, selection in selections.items()
            if key in selection
        }
        yield *key, list(stages), "selected" in stages.values()


def backfill_missing(folder):
    source = _read_source(folder)
    missing_keys = set(_find_gaps(stored(folder)))
    loaded_keys = loaded_element_keys(stored(folder))
    for key in missing_keys - set(source):
        yield *key, "not_in_source", None, None, None
    for key in _with_children(source, missing_keys):
        child_status = "child_replaced" if key in loaded_keys else "child_added"
        status = "filled" if key in missing_keys else child_status
        yield *key, status, *_position(source[key]), len(set(source[key].tags))


def backfill_until_complete(folder):
    source, missing_keys, seen = (
        _read_source(folder),
        set(_find_gaps(stored(folder))),
        loaded_element_keys(stored(folder)),
    )
    for iteration in itertools.count(1):
        if not missing_keys:
            return
        fetched = _with_children(source, missing_keys)
        yield from (
            (*key, iteration, key in source) for key in (missing_keys | fetched) - seen
        )
        seen |= missing_keys | fetched
        missing_keys = {
            child for key in fetched for child in _get_child_refs(source[key])
        } - seen


def project_to_utm(folder):
    for e in _read_source(folder).values():
        if e.kind == "node" and mercator.is_in_utm_range(e.lat, e.lon):
            zone = min(int((e.lon + 180) / 6) + 1, 60)
            if 56 <= e.lat < 64 and 3 <= e.lon < 12:
                zone = 32
            if e.lat >= 72 and 0 <= e.lon <= 42:
                zone = min(
                    (31, 33, 35, 37), key=lambda z, lon=e.lon: abs(6 * z - 183 - lon)
                )
            letter = "CDEFGHJKLMNPQRSTUVWX"[
                sum(e.lat >= boundary for boundary in range(-72, 80, 8))
            ]
            yield e.id, *mercator.to_metres(
                e.lat, e.lon, zone
            ), zone, letter, f"{zone}{letter}"


def _valid_grid_points(folder):
    for point_id, x, y, zone, letter, northern in set(rows(folder, "grid_points")):
        if None in (x, y, zone) or bool(letter) == (northern is not None):
            continue
        in_range = 1e5 <= x < 1e6 and 0 <= y <= 1e7 and 1 <= zone <= 60
        if in_range and re.fullmatch("[C-HJ-NP-Xc-hj-np-x]?", letter or ""):
            yield point_id, x, y, zone, letter.upper() >= "N" if letter else northern


def unproject_from_utm(folder):
    for point_id, *point in _valid_grid_points(folder):
        yield point_id, point[-1], *mercator.to_degrees(*point)


def reproject_grid_points(folder):
    for point_id, x, y, zone, northern in _valid_grid_points(folder):
        lat, lon = mercator.to_degrees(x, y, zone, northern)
        if zone == 33:
            yield point_id, zone, x, y
        elif zone in (32, 34):
            yield point_id, zone, *(
                mercator.to_metres(lat, lon) if -80 <= lat <= 84 else (None, None)
            )
