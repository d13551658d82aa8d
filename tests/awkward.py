"""A small dataset of input tables consisting mostly of edge cases.

All data is synthetic, including the corrupt documents, sites and proxy addresses.
"""

import json

from tests.brute_force.mercator import to_degrees
from tests.support import timestamp_at, write_table

EAST, NORTH = 300_000, 5_250_000

CATALOG = [
    *(("amenity", value) for value in ("cafe", "cafe", "*", 'say "a,b"', None, "")),
    *(("highway", value) for value in ("bus_stop", "residential", "path")),
    *(("natural", value) for value in ("grassland", "water", "wood")),
    *(("landuse", value) for value in ("forest", "meadow")),
    ("public_transport", "platform"),
    ("building", "house"),
    ("barrier", "fence"),
    ("route", "bus"),
    ("leisure", "park"),
    ("tourism", "zoo"),
    ("bare", None),
    ("", "keyless"),
    ("007", "digits"),
    ("größe:a/b", "odd folder"),
]

NODES = {
    **dict(
        enumerate(
            [(0, 0), (10, 0), (10, 10), (0, 10), (2, 2), (4, 2), (4, 4), (2, 4)], 1
        )
    ),
    **dict(
        enumerate(
            [(20, 0), (23, 4), (23, 10), (30, 4), (0, 0), (3, 3), (5, 0), (7, 7)], 9
        )
    ),
    **{17: (20, 0), 18: (900, 900), 19: (950, 900)},
}
WAYS = {
    100: [1, 2, 3, 4, 1],
    101: [5, 6, 7, 8, 5],
    102: [1, 2, 3],
    103: [1, 4, 3],
    104: [9, 10],
    105: [11, 10],
    106: [10, 99, 12],
    107: [1, 2, 3, 13],
    108: [1, 3, 2, 4, 1],
    109: [16],
    110: [97, 99],
    111: [18, 18, 19],
    112: [1, 13],
    113: [1, 15, 2, 1],
}
RELATIONS = {
    200: "w104: n9:stop w105: n11:stop w101:platform n98:stop w199:",
    201: "w102:outer w103:outer w101:inner",
    202: "w100:outer",
    203: "w100:outer",
    204: "w100:outer w101:inner",
    205: "w101:inner",
    206: "w102:outer w112:outer",
    207: "r200: r299: r208:",
    208: "r207:parent",
    209: "n9:stop n9:stop w104: w104: w106:Outer w109:platform",
    210: "w104: w105: w106: w100:part w101:part w108:part",
}
TAGS = {
    "n9": "highway=bus_stop|public_transport=platform|name=Markt|name= Markt",
    "n17": "public_transport=platform",
    "n11": "amenity=school|bare=1",
    "n12": "amenity=Cafe|amenity=cafe |amenity=cafe;bar",
    "n14": "amenity=cafe|amenity=cafe|amenity=",
    "n15": "=keyless|007=digits|größe:a/b=odd folder",
    "n16": 'amenity=say "a,b"',
    "n5": "amenity=*",
    "n96": "amenity=cafe",
    **dict.fromkeys(["w100", "w108", "w112", "w113", "w9"], "building=house"),
    "w104": "highway=residential",
    **dict.fromkeys(["w106", "w109", "w110", "w111"], "highway=path"),
    "w107": "barrier=fence",
    **dict.fromkeys(["r200", "r208", "r209", "r210", "r298"], "route=bus"),
    "r201": "landuse=forest",
    "r202": "leisure=park",
    "r203": "leisure=park|tourism=zoo",
    "r204": "landuse=meadow|natural=grassland",
    "r205": "natural=water",
    "r206": "natural=wood",
    "r207": "type=route_master",
}

FIRST_DOWNLOAD = """<?xml version='1.0' encoding='UTF-8'?><osm version="0.6">
  <node id="1" lat="47.8" lon="13.04">
    <tag k="amenity" v="cafe"/><tag k="name" v=" A &amp; B&#9;ö"/>
    <tag k='ref' v='007'/><tag k='ref' v='007'/><tag k="note" v=""/><tag k="note"/><tag v="x"/>
  </node>
  <node id="2" lat="47.0" lon="13.0"/><node id="2" lat="47.8" lon="13.05"/>
  <node id="5000000000" lat="47.81" lon="13.05" version="9"/>
  <!-- <node id="3" lat="1" lon="1"/> --><gone><node id="3" lat="1" lon="1"/></gone><Node id="3"/>
  <node id="n4" lat="1" lon="1"/><node id="9223372036854775808" lat="1" lon="1"/><node/>
  <node id="4" lat="47,5" lon="13"/><node id="4" lat="NaN" lon="1d"/><node id="4" lat="85" lon="0"/>
  <way id="1">
    <nd ref="1"/><nd ref="2"/><tag k="leisure" v="park"/><nd ref="5000000000"/><nd ref="1"/>
  </way>
  <way id="2"/><way id="3"><nd ref="x"/><nd ref="1"/></way><way id="4"><nd ref="7"/></way>
  <relation id="1">
    <member type="node" ref="1" role="stop"/><member type="way" ref="1" role=""/>
    <member type="node" ref="2" role="stop"/><member type="way" ref="4"/><tag k="route" v="bus"/>
  </relation>
  <relation id="2"><member type="area" ref="1"/></relation>
  <relation id="3"><member ref="1"/><member type="way" ref="1.0" role="a"/><member/></relation>
</osm>"""
MAP_FILES = [
    (1, timestamp_at(10), FIRST_DOWNLOAD),
    (2, timestamp_at(10), FIRST_DOWNLOAD),
    (3, timestamp_at(20), FIRST_DOWNLOAD[:400]),
    (4, timestamp_at(20), FIRST_DOWNLOAD + "<osm/>"),
    (
        5,
        timestamp_at(20),
        "<osm><note>A & B</note><node id='8' lat='1' lon='1'/></osm>",
    ),
    (6, timestamp_at(20), None),
    (7, timestamp_at(20), ""),
    (8, timestamp_at(20), "Busy."),
    (9, timestamp_at(20), "<html>Busy.</html>"),
    (
        10,
        timestamp_at(0),
        "<osm><node id='1' lat='40' lon='13'/><node id='99' lat='-3' lon='12'/></osm>",
    ),
    (
        11,
        timestamp_at(30),
        "<osm><node id='2' lat='99' lon='13'/><way id='110'><nd ref='95'/></way></osm>",
    ),
    (
        12,
        timestamp_at(40),
        "<osm><relation id='200'/><node id='14' lat='47.4' lon='12.3'/></osm>",
    ),
]

EMPTY_HTML = (
    '<html xmlns="http://www.w3.org/1999/xhtml"><head></head><body></body></html>'
)
RULES = [
    ("c.example", "c_site", r"-[0-9]{8,10}", "plain", "#unused"),
    (
        "www.d.example:8443",
        "c_site",
        r"^(?!.*agency).*-[0-9]{8,10}",
        "rendered",
        "#frame",
    ),
    ("e.example", "007", r"detail/[0-9a-f]{4}", "rendered", None),
]
TEMPLATES = [
    (
        1,
        "\n https://c.example/s?\n\tpage={page}",
        [("page", ["7", "8", "7", "1 00"]), ("x", ["1"])],
    ),
    (2, "https://c.example/s?page=7", None),
    (
        3,
        "https://www.d.example:8443/{a}/{a}?seite={n}",
        [("a", ["{n}", "$1"]), ("n", ["1", "2"])],
    ),
    (4, "https://e.example/?page=&seite=12345678901", []),
    (5, "https://unknown.example/", None),
    (6, "nowhere", None),
    (7, "https://c.example/{missing}", [("page", ["1"])]),
    (8, "https://c.example/none", [("unused", [])]),
]
SEED_URL = "https://c.example/s?page=7"


def parse_element_key(name):
    return {"n": "node", "w": "way", "r": "relation"}[name[0]], int(name[1:])


def members(member_spec):
    return [
        (*parse_element_key(name), role)
        for name, role in (m.split(":") for m in member_spec.split())
    ]


def _member_rows():
    for rel, member_spec in RELATIONS.items():
        entries = members(member_spec)
        for member_no, (kind, ref, role) in enumerate(entries, 1):
            pos = sum((k, r) == (kind, role) for k, _, r in entries[:member_no])
            yield from [
                (rel, ref, kind, pos, role),
                (rel, ref, kind, pos, role or None),
            ]


def _tag_rows():
    for name, tags in TAGS.items():
        yield from (
            (*parse_element_key(name)[::-1], *tag.split("=")) for tag in tags.split("|")
        )
    yield from [
        (9, "node", None, "x"),
        (9, "node", "amenity", None),
        (9, "node", None, None),
    ] * 2


def _source_rows():
    transit = [("public_transport", None)] * 2
    building = [("building", "yes"), ("shop", "")]
    nodes = {
        **{
            1: (47.5, 13.0, transit),
            2: (47.6, 13.0, []),
            3: (46.9442948152, 13.993706353, building),
        },
        **{4: (47.5, 11.0, transit), 5: (47.5, 15.0, None), 6: (None, 13.0, transit)},
        **{
            7: (49.9, 12.2, None),
            8: (89.0, 13.0, None),
            98: (95.0, 0.0, None),
            99: (-1.0, 9.0, None),
        },
        **{
            20 + i: (*coords, None)
            for i, coords in enumerate([(78, 9), (78, 9.1), (78, 42), (0, 180)])
        },
        **{
            30 + i: (*coords, None)
            for i, coords in enumerate([(84, -180), (-80, 3), (56, 3), (64, 3)])
        },
    }
    ways = {
        **{1: ([1, 2, 8, 70], None), 2: ([4, 6, 71, 5], transit), 3: ([4, 7], transit)},
        **{
            4: ([2], building),
            5: (None, transit),
            6: ([7, 5], None),
            199: ([1, 20, 72], None),
        },
    }
    relations = {
        **{
            1: ("w1:a w6: w1:a r2:", None),
            2: ("n21: r3:", None),
            3: ("r1: n22:", transit),
        },
        **{
            4: ("w4: n23:", transit),
            299: ("w3: r300: r207:", None),
            300: ("r301: r2:", None),
        },
        301: ("r299: r302: n73:", None),
    }
    for node, (lat, lon, tags) in nodes.items():
        yield node, "node", lat, lon, tags, None, None
    for way, (refs, tags) in ways.items():
        yield way, "way", None, None, tags, refs, None
    for rel, (member_spec, tags) in relations.items():
        yield rel, "relation", None, None, tags, None, [
            (kind, ref, role or None) for kind, ref, role in members(member_spec)
        ]


def _grid_points():
    valid_point = (500_000.0, 5_000_000.0, 32, "U", None)
    variants = [
        [None, 99_999.0, 1e5, 999_999.0, 1e6, float("nan")],
        [None, -1.0, 0.0, 9.5e6, 1e7 + 1],
        [None, 0, 1, 33, 34, 60, 61],
        [None, "", "h", "n", " U", "U\n", "UU", "A", "I", "o", "Y", "ſ"],
        [True, False],
    ]
    points = [
        (*valid_point[:i], v, *valid_point[i + 1 :])
        for i, values in enumerate(variants)
        for v in values
    ]
    points += [(4e5, 6e6, 34, "", False), (4e5, 6e6, 32, None, True)]
    return [(point_id, *point) for point_id, point in enumerate(points)] * 2


def render_anchors(*hrefs):
    return "".join(f'<a href="{href}">more</a>' for href in hrefs)


def render_html_table(header, *body):
    def render_row(tag, cells):
        return (
            "<tr>"
            + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells.split("|"))
            + "</tr>"
        )

    rows = "\n".join(render_row("td", cells) for cells in body)
    return f"<table><thead>{render_row('th', header)}</thead><TBODY class=x>{rows}</TBODY></table>"


def fetch_log():
    large_html = "<p>" + 'wö"rd 🏡\x7f\n' * 250 + "</p>"
    d_site = "https://www.d.example:8443"
    proxy_header = "IP Address|Port|Code|Anonymity|Https|Https"
    hrefs = (
        "/a-10000001 /a-10000001 /a-10000001?ref=x /b-10000002 /c-10000003 /d-10000004"
    )
    fetches = [
        (SEED_URL, "plain", 1, 0, render_anchors("/earlier-10000009")),
        (
            SEED_URL,
            "plain",
            2,
            0,
            render_anchors(*hrefs.split(), "/e?id=-10000005", "/about"),
        ),
        (SEED_URL, "rendered", 1, 0, render_anchors("/unused-10000009")),
        ("https://c.example/s?page=8", "plain", 1, 0, None),
        ("https://c.example/s?page=100", "rendered", 1, 1, "<p>stray frame</p>"),
        ("https://c.example/a-10000001", "plain", 1, 0, f"\xa0\n{large_html}　"),
        ("https://c.example/c-10000003", "plain", 1, 0, large_html),
        ("https://c.example/c-10000003", "plain", 4, 0, "<p>short</p>"),
        ("https://c.example/d-10000004", "plain", 1, 0, f" {EMPTY_HTML}{EMPTY_HTML}\n"),
        (
            f"{d_site}/$1/$1?seite=1",
            "plain",
            1,
            0,
            render_anchors("/agency/y-22222222"),
        ),
        (
            f"{d_site}/$1/$1?seite=1",
            "rendered",
            1,
            0,
            render_anchors("x-11111111//y-22222222", "/z-10000001"),
        ),
        (
            f"{d_site}/$1/$1?seite=2",
            "rendered",
            1,
            0,
            render_anchors("//o.example/n-123456789012#top"),
        ),
        (f"{d_site}/{{n}}/{{n}}?seite=1", "rendered", 1, 0, None),
        (f"{d_site}/{{n}}/{{n}}?seite=2", "rendered", 1, 0, ""),
        *[
            (f"{d_site}/x-11111111/y-22222222", "rendered", 2, 0, html)
            for html in ("<p>", large_html)
        ],
        *[
            (f"{d_site}/x-11111111/y-22222222", "rendered", n, 1, f" f{n} ")
            for n in (1, 2, 2, 3)
        ],
        (f"{d_site}/x-11111111/y-22222222", "rendered", 2, 1, None),
        (
            "https://e.example/?page=&seite=12345678901",
            "plain",
            1,
            0,
            render_anchors("/detail/00ab"),
        ),
        ("https://e.example/detail/00ab", "rendered", 1, 0, large_html),
        ("https://e.example/detail/00ab", "rendered", 1, 1, "<p>not kept</p>"),
        ("nowhere", "plain", 1, 0, render_anchors("/a-10000001")),
    ]
    for body in (
        [
            "192.0.2.1|80|AT|anonymous|yes",
            "192.0.2.2|81|DE|elite proxy|no|<b>yes</b>|extra",
        ]
        * 2,
        [
            "192.0.2.3|80|SK|anonymous|yes",
            "192.0.2.4|80|de|elite proxy|yes",
            "192.0.2.5|&lt;80",
        ],
        ["192.0.2.6|80|JP|elite proxy|yes"],
    ):
        fetches.append(
            (
                "https://relays.example/",
                "plain",
                1,
                0,
                render_html_table(proxy_header, *body),
            )
        )
    return [
        (
            n,
            *row,
            "timeout" if row[-1] is None else None,
            timestamp_at(2.5 * n),
            n % 5 * 59.99996 or None,
        )
        for n, row in enumerate(fetches, 1)
    ]


def listing_files():
    def serialize_record(html, timestamp="31.03.2024 02:30:00"):
        return json.dumps(
            {"url": "https://c.example/ö", "html": html, "timestamp": timestamp},
            indent=4,
        )

    header = "Rooms|Price|Area|Latitude|Longitude"
    bodies = [
        None,
        "",
        "  ",
        "[]",
        "[{}]",
        "null",
        "{} {}",
        "{},{}",
        "{}]}",
        "{'url': 'x'}",
        "{}",
    ]
    bodies += [
        serialize_record(["<p>"])[:-9],
        serialize_record([]),
        serialize_record(["<p>🏡</p>", "frame"], "2024-03-01T10:00:00"),
    ]
    bodies += [
        serialize_record(
            [render_html_table(header, "2,5|on request| 80\xa0|95|1e1")],
            "30.02.2024 10:00:00",
        )
    ]
    bodies += [
        serialize_record("no list"),
        serialize_record({"a": [1]}),
        r'{"html": ["\u00"]}',
        '{"url": "\n"}',
    ]
    bodies += ['{"url": "u"}], "x": [1', '{"url": "u"}, {}], "x": [1']
    for n in range(12):
        lat, lon = to_degrees(EAST + 70 * n, NORTH + 9 * n**3, 33, True)
        cells = f"{1 + n % 3}|{n * 900 + n % 4 * 77}|{40 + n * n}|{lat:.7f}|{lon:.7f}"
        bodies.append(
            serialize_record(
                [render_html_table(header, cells, "1|2|3|4|5")],
                f"01.0{1 + n // 9}.2024 00:00:00",
            )
        )
    return [
        (f"c_site_{10000002 + 100 * n}.json", body) for n, body in enumerate(bodies)
    ]


def write_tables(folder):
    tables = {
        "map_files": MAP_FILES,
        "source_elements": [*_source_rows(), *_source_rows()],
        "map_nodes": [(node, EAST + x, NORTH + y) for node, (x, y) in NODES.items()],
        "map_way_nodes": [
            (way, *ref) for way, refs in WAYS.items() for ref in enumerate(refs, 1)
        ],
        "map_members": _member_rows(),
        "map_tags": _tag_rows(),
        "map_catalog": CATALOG,
        "grid_points": _grid_points(),
        "site_rules": RULES,
        "search_templates": TEMPLATES,
        "page_fetches": fetch_log() + fetch_log()[::-3],
        "listing_files": listing_files(),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
