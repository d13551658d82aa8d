"""Random input tables that use low-cardinality IDs, positions and names to force collisions.

All data is synthetic.
"""

import random
from xml.sax.saxutils import quoteattr

from tests import awkward
from tests.support import timestamp_at, write_table

ELEMENT_TYPES = ("node", "way", "way", "relation")
ROLES = (None, "", "stop", "platform", "Outer")
TAGS = [
    *awkward.CATALOG,
    ("name", "b"),
    ("name", "A"),
    ("building", "yes"),
    ("shop", None),
]
GRID_SIZE = 7


def _generate_map_tables(rng):
    def get_node_id(x, y):
        return x * GRID_SIZE + y

    def generate_box():
        (left, right), (bottom, top) = (rng.sample(range(GRID_SIZE), 2) for _ in "xy")
        corners = [
            (left, bottom),
            (right, bottom),
            (right, top),
            (left, top),
            (left, bottom),
        ]
        return [get_node_id(*corner) for corner in corners]

    # Ring members are complete boxes or unit grid edges, so their faces are unambiguous.
    grid_edges = [
        [get_node_id(x, y), get_node_id(x + d, y + 1 - d)]
        for x in range(3)
        for y in range(3)
        for d in (0, 1)
    ]
    way_pools = [grid_edges, [generate_box() for _ in range(30)]]
    ways = [
        *grid_edges,
        *way_pools[1],
        *(rng.choices(range(60), k=rng.randint(1, 5)) for _ in range(40)),
    ]
    members = []
    for rel_id in range(60):
        for _ in range(rng.randrange(12)):
            members.append(
                (
                    rel_id,
                    rng.randrange(100),
                    rng.choice(ELEMENT_TYPES),
                    rng.randint(1, 2),
                    rng.choice(ROLES),
                )
            )
        for role in rng.sample(["outer", "inner"], rng.randint(0, 2)):
            boxes = {ring[0]: ring for ring in rng.sample(way_pools[1], 3)}.values()
            rings = rng.choice([rng.sample(grid_edges, 15), boxes])
            members += [(rel_id, ways.index(ring), "way", 1, role) for ring in rings]
    node_positions = [(n, *divmod(n % GRID_SIZE**2, GRID_SIZE)) for n in range(55)]
    return {
        "map_nodes": [
            (n, awkward.EAST + 100 * x, awkward.NORTH + 100 * y)
            for n, x, y in node_positions
        ],
        "map_way_nodes": [
            (way_id, *ref)
            for way_id, refs in enumerate(ways)
            for ref in enumerate(refs, 1)
        ],
        "map_members": members + members[::5],
        "map_tags": [
            (rng.randrange(100), rng.choice(ELEMENT_TYPES), *rng.choice(TAGS))
            for _ in range(900)
        ],
    }


def _generate_element(rng, kind, element_id):
    def generate_list(generate_item):
        return [generate_item() for _ in range(rng.randrange(4))]

    lat = rng.choice([None, 91, *[rng.uniform(46, 49)] * 9])
    lon = rng.uniform(11, 15)
    refs = generate_list(lambda: rng.randrange(110))
    members = generate_list(
        lambda: (rng.choice(ELEMENT_TYPES), rng.randrange(110), rng.choice(ROLES))
    )
    return (
        element_id,
        kind,
        *((lat, lon) if kind == "node" else (None, None)),
        generate_list(lambda: rng.choice(TAGS)),
        refs if kind == "way" else None,
        members if kind == "relation" else None,
    )


def _to_osm_xml(elements):
    def render_tag(name, inner_xml="", **attributes):
        rendered_attrs = (
            f" {k}={quoteattr(str(v))}" for k, v in attributes.items() if v is not None
        )
        return f"<{name}{''.join(rendered_attrs)}>{inner_xml}</{name}>"

    def render_element(element_id, kind, lat, lon, tags, refs, members):
        children = [render_tag("tag", k=k, v=v) for k, v in tags] + [
            render_tag("nd", ref=r) for r in refs or []
        ]
        children += [
            render_tag("member", type=k, ref=ref, role=role)
            for k, ref, role in members or []
        ]
        return render_tag(kind, "".join(children), id=element_id, lat=lat, lon=lon)

    return render_tag("osm", "".join(render_element(*element) for element in elements))


def _generate_fetch_log(rng):
    hosts = [rule[0] for rule in awkward.RULES[:2]]
    paths = [f"/{name}-{10000000 + n}" for name in "ab" for n in range(14)]
    for fetch_id in range(700):
        if fetch_id % 8:
            path = rng.choice(paths)
            html = rng.choice(
                ["", awkward.EMPTY_HTML, "<p>ö</p>", "ö" * rng.randint(970, 1010) + " "]
            )
        else:
            path = f"/?page={rng.randrange(12)}"
            html = awkward.render_anchors(
                *(
                    p + rng.choice(["", "?x", "#y"])
                    for p in rng.sample(paths, rng.randrange(7))
                )
            )
        yield (
            fetch_id,
            f"https://{rng.choice(hosts)}{path}",
            rng.choice(["plain", "rendered"]),
            rng.randint(1, 3),
            rng.choice([0, 0, 1]),
            *((html, None) if rng.random() < 0.85 else (None, "timeout")),
            timestamp_at(rng.randrange(0, 70, 5)),
            rng.choice([None, 0.5, 1.25]),
        )


def write_tables(output_dir, seed=0):
    rng = random.Random(seed)
    awkward.write_tables(output_dir)
    page_params = [("page", [str(n) for n in range(14)])]

    def generate_map_xml():
        return _to_osm_xml(
            _generate_element(rng, rng.choice(ELEMENT_TYPES), rng.randrange(50, 110))
            for _ in range(9)
        )

    tables = {
        **_generate_map_tables(rng),
        "source_elements": [
            _generate_element(rng, kind, n)
            for kind in sorted(set(ELEMENT_TYPES))
            for n in rng.sample(range(110), 95)
        ],
        "map_files": [
            (n, timestamp_at(rng.randrange(4)), generate_map_xml()) for n in range(25)
        ],
        "search_templates": [
            (n, f"https://{rule[0]}/?page={{page}}", page_params)
            for n, rule in enumerate(awkward.RULES)
        ],
        "page_fetches": _generate_fetch_log(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
