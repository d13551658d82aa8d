"""Brute-force queries for grids, comparable prices and transit reach. Each takes the data folder."""

import itertools
import math
import statistics
from collections import Counter

from tests.brute_force import crawl, layers
from tests.brute_force.common import group_by_key


def _grid_crossings(a, b, size):
    """Return the endpoints and grid line crossings of segment a-b as sorted fractions of its length."""
    fractions = {0, 1}
    for start, end in zip(a, b):
        grid_lines = range(
            math.floor(min(start, end) / size) + 1, math.ceil(max(start, end) / size)
        )
        fractions |= {(line * size - start) / (end - start) for line in grid_lines}
    return sorted(fractions)


def _interpolate(a, b, fraction):
    return a[0] + (b[0] - a[0]) * fraction, a[1] + (b[1] - a[1]) * fraction


def lengths_by_cell(sides, size):
    lengths = Counter()
    for a, b in sides:
        for start, end in itertools.pairwise(_grid_crossings(a, b, size)):
            x, y = _interpolate(a, b, (start + end) / 2)
            lengths[int(x // size), int(y // size)] += math.dist(a, b) * (end - start)
    return lengths


def cover_by_cell(shapes, size):
    """Return the covered area per cell. Each shape is a list of edges, filled by the even-odd rule."""

    def interpolate_y(edge, x):
        return _interpolate(*edge, (x - edge[0][0]) / (edge[1][0] - edge[0][0]))[1]

    edges_by_column = group_by_key(
        (column, (shape_id, (a, b)))
        for shape_id, edges in enumerate(shapes)
        for a, b in map(sorted, edges)
        for column in range(math.floor(a[0] / size), math.ceil(b[0] / size))
        if a[0] < b[0]
    )
    areas = Counter()
    for column, edges in edges_by_column.items():
        x_breaks = {
            _interpolate(*edge, t)[0]
            for _, edge in edges
            for t in _grid_crossings(*edge, size)
        }
        for (_, edge_a), (_, edge_b) in itertools.combinations(edges, 2):
            left, right = max(edge_a[0][0], edge_b[0][0]), min(
                edge_a[1][0], edge_b[1][0]
            )
            y_diffs = [
                interpolate_y(edge_a, x) - interpolate_y(edge_b, x)
                for x in (left, right)
                if left < right
            ]
            if y_diffs and y_diffs[0] * y_diffs[1] < 0:
                x_breaks.add(
                    left + (right - left) * y_diffs[0] / (y_diffs[0] - y_diffs[1])
                )
        x_breaks = {min(max(x, column * size), (column + 1) * size) for x in x_breaks}
        for left, right in itertools.pairwise(sorted(x_breaks)):
            x, active_shapes = (left + right) / 2, set()
            crossings = sorted(
                (interpolate_y(edge, x), i)
                for i, edge in edges
                if edge[0][0] <= x < edge[1][0]
            )
            for (low, shape_id), (high, _) in itertools.pairwise(crossings):
                active_shapes ^= {shape_id}
                for row in (
                    range(math.floor(low / size), math.ceil(high / size))
                    if active_shapes
                    else ()
                ):
                    overlap = min(high, (row + 1) * size) - max(low, row * size)
                    areas[column, row] += (right - left) * overlap
    return areas


def land_cover(folder, size=250):
    shapes = {
        (*feature[:3], id(shape)): shape
        for feature, shape in layers.built(folder).layer_rows()
        if shape.vertices and (shape.layer != "points" or feature[0] == "node")
    }
    for key, group in group_by_key(
        (shape_key[2], shape) for shape_key, shape in shapes.items()
    ).items():
        points = [shape.vertices[0] for shape in group if shape.layer == "points"]
        edges_by_layer = group_by_key(
            (
                shape.layer,
                [
                    [tuple(map(float, endpoint)) for endpoint in edge]
                    for edge in shape.sides or ()
                ],
            )
            for shape in group
        )
        measures = (
            Counter((int(x // size), int(y // size)) for x, y in points),
            lengths_by_cell(itertools.chain(*edges_by_layer.get("lines", ())), size),
            cover_by_cell(edges_by_layer.get("polygons", ()), size),
        )
        for cell in set().union(*measures):
            if max(measure[cell] for measure in measures) > 1e-6:
                yield *cell, key, *(measure[cell] for measure in measures)


def comparable_prices(listings, k=10):
    for listing_id, saved_at, price, area, *position in listings:
        nearest = sorted(
            (
                math.dist(position, candidate[4:]),
                candidate[0],
                candidate[2] / candidate[3],
            )
            for candidate in listings
            if saved_at and candidate[1] and candidate[1] < saved_at
            if (candidate[2] or 0) > 0 and area / 2 <= candidate[3] <= area * 2
        )[:k]
        if not nearest:
            yield listing_id, [], None, None, None
            continue
        distances, comparable_ids, unit_prices = zip(*nearest)
        estimate = area * statistics.median(unit_prices)
        yield listing_id, comparable_ids, distances[-1], estimate, (
            price / estimate if (price or 0) > 0 else None
        )


def comparable_listing_prices(folder):
    listing_positions = crawl.placed_listings(folder).items()
    return comparable_prices(
        [
            (row[0], *row[3:6], *position)
            for row, position in listing_positions
            if (row[5] or 0) > 0
        ]
    )


def reach_by_rides(origins, routes, nodes, radius=500):
    for origin_id, position in origins.items():
        frontier = {
            stop
            for route in routes
            for stop in route
            if math.dist(position, nodes[stop]) <= radius
        }
        if not frontier:
            yield origin_id, 0, 0, None
        visited, n_rides = set(), 0
        while frontier:
            yield origin_id, n_rides, len(frontier), max(
                math.dist(position, nodes[stop]) for stop in frontier
            )
            visited, n_rides = visited | frontier, n_rides + 1
            frontier = (
                set().union(*(route for route in routes if route & frontier)) - visited
            )


def listing_transit_reach(folder):
    map_data = layers.built(folder)
    routes = [
        {
            m[0]
            for m in map_data.members.get(rel, [])
            if (m[1], m[3]) == ("node", "stop")
        }
        & map_data.tables.nodes.keys()
        for rel in map_data.ids("relation", "route")
    ]
    origins = {
        row[0]: position for row, position in crawl.placed_listings(folder).items()
    }
    return reach_by_rides(origins, routes, map_data.tables.nodes)
