"""Reference shape, layer and network queries. Geometry columns are omitted and tested separately."""

import functools
import math
from collections import Counter, namedtuple
from itertools import pairwise

from tests.brute_force import loading, mercator, plane
from tests.brute_force.common import group_by_key, rows

Shape = namedtuple(
    "Shape",
    "layer role vertices n_parts geo_len geo_area built_from holds pos node_id sides",
    defaults=[None] * 8,
)


def _polygon_shape(built_from, role, polygons):
    vertices = [point for rings in polygons for point in rings[0]]
    covers_point = functools.partial(plane.covers, polygons)
    return Shape(
        "polygons",
        role,
        vertices,
        len(polygons),
        *plane.perimeter_and_area(polygons),
        built_from,
        covers_point,
    )._replace(
        sides=[
            segment
            for rings in polygons
            for ring in rings
            for segment in pairwise(ring)
        ]
    )


def _difference_shape(outer, inner):
    boundary = plane.difference_boundary(outer, inner)
    vertices = [(float(x), float(y)) for (x, y), _ in boundary]

    def covers_point(point):
        inside = plane.covers(outer, point) and not plane.covers(inner, point)
        return inside or any(plane.on_segment(point, *segment) for segment in boundary)

    measures = plane.boundary_measures(boundary)
    return Shape(
        "polygons", "outer-inner", vertices, None, *measures, "difference", covers_point
    )._replace(sides=boundary)


def _line_shape(role, lines):
    vertices = [point for line in lines for point in line]
    measures = len(plane.merged(lines)), sum(map(plane.length, lines))
    return Shape(
        "lines",
        role,
        vertices,
        *measures,
        sides=[s for line in lines for s in pairwise(line)],
    )


def get_geometry_issue(shape):
    if shape.layer == "polygons" and not shape.vertices:
        return "empty"
    return "inner_only" if shape.layer == "polygons" and shape.role == "inner" else None


class Map:
    """In-memory model of the features and shapes built from one set of base tables."""

    def __init__(self, tables, catalog):
        self.tables = tables
        catalog_tags = {entry for entry in catalog if entry.feature is not None}
        self.features = group_by_key(
            ((t[1], t[0]), t[2:]) for t in tables.tags if t[2:] in catalog_tags
        )
        self.way_nodes = group_by_key(
            (way, node) for way, _, node in sorted(tables.way_nodes)
        )
        self.members = group_by_key(
            (member[0], member[1:]) for member in tables.members
        )
        self.shapes = {
            element_key: list(
                getattr(self, f"_{element_key[0]}_shapes")(element_key[1])
            )
            for element_key in self.features
        }

    def ids(self, kind, key=None):
        for (element_kind, element_id), tags in self.features.items():
            if element_kind == kind and any(
                key in (None, tag_key) for tag_key, _ in tags
            ):
                yield element_id

    def line(self, way):
        nodes = self.tables.nodes
        return tuple(
            nodes[node] for node in self.way_nodes.get(way, []) if node in nodes
        )

    def member_lines(self, rel, target):
        def classify_member(role, line):
            return (
                "ring"
                if role in ("outer", "inner")
                else "polygon" if line[0] == line[-1] else "line"
            )

        ways = [
            (role, self.line(ref))
            for ref, kind, _, role in self.members.get(rel, [])
            if kind == "way"
        ]
        return group_by_key(
            way for way in ways if len(way[1]) > 1 and classify_member(*way) == target
        )

    def _node_shapes(self, node):
        vertices = [self.tables.nodes[node]] if node in self.tables.nodes else []
        yield Shape("points", None, vertices, node_id=node)

    def _way_shapes(self, way):
        line = self.line(way)
        if len(line) > 1 and line[0] == line[-1]:
            yield _polygon_shape("way", None, plane.polygons_of_rings([line]))
        elif len(line) > 1:
            yield _line_shape(None, [line])

    def _relation_shapes(self, rel):
        for ref, kind, pos, role in self.members.get(rel, []):
            if kind == "node" and ref in self.tables.nodes:
                yield Shape(
                    "points", role, [self.tables.nodes[ref]], pos=pos, node_id=ref
                )
        for role, lines in self.member_lines(rel, "line").items():
            yield _line_shape(role, lines)
        for role, lines in self.member_lines(rel, "polygon").items():
            yield _polygon_shape("members", role, plane.polygons_of_rings(lines))
        polygons_by_role = {
            r: plane.polygons_of_lines(ls)
            for r, ls in self.member_lines(rel, "ring").items()
        }
        if len(polygons_by_role) == 2:
            yield _difference_shape(**polygons_by_role)
        elif polygons_by_role:
            yield _polygon_shape("single_role", *polygons_by_role.popitem())

    def layer_rows(self, layer=None):
        for element_key, shapes in self.shapes.items():
            for tag in self.features[element_key]:
                yield from (
                    ((*element_key, *tag), s)
                    for s in shapes
                    if layer in (None, s.layer)
                )

    def relation_shapes(self, built_from):
        for rel in self.ids("relation"):
            yield from (
                (rel, s)
                for s in self.shapes["relation", rel]
                if s.built_from == built_from
            )


@functools.cache
def built(folder, tables=loading.stored):
    return Map(tables(folder), rows(folder, "map_catalog"))


def _sum_rounded(values):
    values = [value for value in values if value is not None]
    return float(sum(round(value, 6) for value in values)) if values else None


def relation_lines(folder):
    for rel in built(folder).ids("relation"):
        for role, lines in built(folder).member_lines(rel, "line").items():
            yield rel, role, len(lines), len(plane.merged(lines)), sum(
                map(plane.length, lines)
            )


def way_polygons(folder):
    for feature, s in built(folder).layer_rows("polygons"):
        if s.built_from == "way":
            yield *feature[1:], s.geo_len, s.geo_area, get_geometry_issue(s)


def relation_closed_polygons(folder):
    for rel, s in built(folder).relation_shapes("members"):
        yield rel, s.role, s.n_parts, s.geo_len, s.geo_area


def role_polygons(folder):
    for rel in built(folder).ids("relation"):
        for role, lines in built(folder).member_lines(rel, "ring").items():
            polygons = plane.polygons_of_lines(lines)
            yield rel, role, len(polygons), *plane.perimeter_and_area(polygons)


def polygons_with_holes(folder):
    for rel, s in built(folder).relation_shapes("difference"):
        yield rel, s.geo_len, s.geo_area, get_geometry_issue(s)


def lines_layer(folder):
    for feature, s in built(folder).layer_rows("lines"):
        yield *feature, s.role, s.n_parts, s.geo_len


def polygons_layer(folder):
    for feature, s in built(folder).layer_rows("polygons"):
        yield *feature, s.built_from, s.role, s.geo_len, s.geo_area, get_geometry_issue(
            s
        )


def build_map_layers(folder, *tables):
    for feature, s in built(folder, *tables).layer_rows():
        has_point_coords = s.layer == "points" and s.vertices
        x, y = (
            (round(v, 4) for v in s.vertices[0]) if has_point_coords else (None, None)
        )
        yield s.layer, *feature, s.role, s.pos, s.node_id, x, y, s.geo_len, s.geo_area, get_geometry_issue(
            s
        )


def legacy_map_layers(folder):
    for row in build_map_layers(folder):
        n_features = len(built(folder).features[row[1:3]])
        single_role_copies = int(n_features == 1)
        n_copies = {
            "outer-inner": n_features,
            "outer": single_role_copies,
            "inner": single_role_copies,
        }.get(row[5], 1)
        if row[0] == "lines":
            yield *row[:5], None, *row[6:]
        else:
            yield from [row] * (n_copies if row[0] == "polygons" else 1)


def map_files_to_layers(folder):
    return build_map_layers(folder, loading.downloaded)


def update_map_in_place(folder):
    return build_map_layers(folder, loading.updated)


def build_layers_by_zone(folder):
    elements = loading.elements_with_valid_coordinates(folder)
    base_tables = loading.flatten_elements(elements)
    zones = {node: zone for node, _, _, zone, *_ in loading.project_to_utm(folder)}

    def resolve_node_ids(kind, element_id):
        if not (e := elements.get((kind, element_id))):
            return set()
        children = [("node", ref) for ref in e.refs] + [
            m[:2] for m in e.members if m[0] != "relation"
        ]
        return (
            {element_id}
            if kind == "node"
            else set().union(*(resolve_node_ids(*child) for child in children))
        )

    def get_srid(nodes):
        return zones[min(nodes)] + (
            32700 if elements["node", min(nodes)].lat < 0 else 32600
        )

    element_nodes = {
        key: nodes for key in elements if (nodes := resolve_node_ids(*key))
    }
    tags_by_srid = group_by_key(
        (get_srid(element_nodes[t[1], t[0]]), t)
        for t in base_tables.tags
        if (t[1], t[0]) in element_nodes
    )
    for srid, zone_tags in tags_by_srid.items():
        tables = base_tables._replace(nodes={}, tags=zone_tags)
        for e in (
            elements["node", node]
            for t in zone_tags
            for node in element_nodes[t[1], t[0]]
        ):
            x, y = mercator.to_metres(e.lat, e.lon, srid % 100)
            tables.nodes[e.id] = x, y + 1e7 * ((srid > 32700) - (e.lat < 0))
        yield from (
            (*row, srid)
            for row in build_map_layers(
                folder, lambda _, zone_tables=tables: zone_tables
            )
        )


def refresh_changed_layers(folder):
    merged_tables, affected = loading.merged(folder), set(loading.current(folder))
    affected |= {
        ("way", way)
        for way, _, node in merged_tables.way_nodes
        if ("node", node) in affected
    }
    affected_nodes_and_ways = {
        element_key for element_key in affected if element_key[0] != "relation"
    }
    affected |= {
        ("relation", rel)
        for rel, ref, kind, *_ in merged_tables.members
        if (kind, ref) in affected_nodes_and_ways
    }
    old, new = (
        group_by_key(
            ((s.layer, *f), s) for f, s in snapshot.layer_rows() if f[:2] in affected
        )
        for snapshot in (built(folder), built(folder, loading.merged))
    )
    for key in {*old, *new}:
        change_type = (
            "added" if key not in old else "rebuilt" if key in new else "removed"
        )
        shapes = new.get(key, [])
        measures = _sum_rounded(s.geo_len for s in shapes), _sum_rounded(
            s.geo_area for s in shapes
        )
        yield *key, change_type, len(old.get(key, [])), len(shapes), *measures


def feature_class_summary(folder):
    rows_by_class = group_by_key(
        ((s.layer, *f[2:]), (f[:2], s)) for f, s in built(folder).layer_rows()
    )
    for key, class_rows in rows_by_class.items():
        measures = _sum_rounded(s.geo_len for _, s in class_rows), _sum_rounded(
            s.geo_area for _, s in class_rows
        )
        yield *key, len(class_rows), len(
            {element_key for element_key, _ in class_rows}
        ), *measures


def layer_window_query(folder):
    for feature, s in built(folder).layer_rows():
        if s.vertices:
            xs, ys = zip(*s.vertices)
            bbox = min(xs), min(ys), max(xs), max(ys)
            if (
                bbox[0] <= 425_000
                and bbox[2] >= 280_000
                and bbox[1] <= 5_325_000
                and bbox[3] >= 5.2e6
            ):
                yield s.layer, *feature, s.role, s.pos, s.node_id, *bbox


def features_without_geometry(folder):
    loaded_keys = loading.loaded_element_keys(loading.stored(folder))
    for element_key, shapes in built(folder).shapes.items():
        if not any(s.vertices for s in shapes):
            fallback_reason = (
                "too_few_vertices" if element_key[0] == "way" else "no_usable_members"
            )
            reason = (
                "not_loaded"
                if element_key not in loaded_keys
                else "empty_polygon" if shapes else fallback_reason
            )
            yield from (
                (*element_key, *tag, reason)
                for tag in built(folder).features[element_key]
            )


def points_in_polygons(folder):
    map_model = built(folder)
    points = [
        (node, *map_model.tables.nodes[node])
        for node in map_model.ids("node")
        if node in map_model.tables.nodes
    ]
    matches = set()
    for element_key, shapes in map_model.shapes.items():
        for s in (s for s in shapes if s.holds and s.vertices):
            (min_x, *_, max_x), (min_y, *_, max_y) = map(sorted, zip(*s.vertices))
            candidates = [
                (n, x, y)
                for n, x, y in points
                if min_x <= x <= max_x and min_y <= y <= max_y
            ]
            matches |= {
                (n, *element_key)
                for n, x, y in candidates
                if s.holds(*plane.exact(((x, y),)))
            }
    return matches


def _streets(map_model):
    return {
        way: map_model.way_nodes[way]
        for way in map_model.ids("way", "highway")
        if way in map_model.way_nodes
    }


def street_network_components(folder):
    streets = _streets(built(folder))
    component_by_way = {way: {way} for way in streets}
    for ways in group_by_key(
        (node, way) for way, nodes in streets.items() for node in nodes
    ).values():
        component = set().union(*(component_by_way[way] for way in ways))
        component_by_way |= dict.fromkeys(component, component)
    return [(way, min(ways), len(ways)) for way, ways in component_by_way.items()]


def street_distance_to_stop(folder):
    map_model = built(folder)
    nodes = loading.stored(folder).nodes
    paths = [
        [node for node in street if node in nodes]
        for street in _streets(map_model).values()
    ]
    stops = set(map_model.ids("node", "public_transport"))
    distances = {
        node: 0.0 if node in stops else math.inf for path in paths for node in path
    }
    prev_distances = None
    while prev_distances != distances:
        prev_distances = dict(distances)
        for a, b in (edge for path in paths for edge in pairwise(path + path[::-1])):
            distances[b] = min(
                distances[b], distances[a] + math.dist(nodes[a], nodes[b])
            )
    return [
        (node, None if distance == math.inf else distance)
        for node, distance in distances.items()
    ]


def transit_route_summary(folder):
    map_model = built(folder)
    routes = list(map_model.ids("relation", "route"))

    def get_member_ids(rel, *kind_and_role):
        return {
            m[0]
            for m in map_model.members.get(rel, [])
            if (m[1], m[3]) == kind_and_role
        }

    stops = {
        rel: get_member_ids(rel, "node", "stop") & map_model.tables.nodes.keys()
        for rel in routes
    }
    for rel in routes:
        platform_counts = Counter(
            len(map_model.line(way)) > 1
            for way in get_member_ids(rel, "way", "platform")
        )
        lines = [
            s
            for s in map_model.shapes["relation", rel]
            if s.layer == "lines" and s.role != "platform"
        ]
        n_connecting_routes = sum(
            other != rel and bool(stops[rel] & stops[other]) for other in routes
        )
        geo_len = _sum_rounded(s.geo_len for s in lines) or 0.0
        yield rel, len(stops[rel]), platform_counts[True], geo_len, sum(
            s.n_parts for s in lines
        ), n_connecting_routes
