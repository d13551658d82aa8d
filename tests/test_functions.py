"""Test column expressions against known values and the standard library."""

import json
import math
import random
import struct
from datetime import datetime

from pyspark.sql.functions import col, explode, size

from landloom.functions import geometry, html, text, times, urls, wkb
from landloom.model import Box
from landloom.sources.schemas import MULTI_POLYGON, POINT
from tests.brute_force import pages
from tests.support import frame, plain


def evaluate_column(spark, schema, rows, column):
    return [value for (value,) in plain(frame(spark, schema, rows).select(column))]


def assert_column_results(spark, data_type, column, cases):
    """Check ``column`` against ``cases``, which maps values of input column ``v`` to expected results."""
    assert (
        dict(zip(cases, evaluate_column(spark, f"v {data_type}", zip(cases), column)))
        == cases
    )


def test_canonical_url(spark):
    cases = {
        **dict.fromkeys(["/a/b?x=1", "a/b", "/a//b"], "https://c.example/a/b"),
        "http://c.example/a?x=1": "http://c.example/a",
        "https://other.example/a#top": "https://other.example/a#top",
        "//c.example/a": "//c.example/a",
        "//other.example/a": "https://c.example//other.example/a",
        "/go?to=c.example": "/go",
    }
    assert_column_results(
        spark, "string", urls.canonical_url("v", "'c.example'"), cases
    )


def test_listing_id(spark):
    cases = {
        (
            "/detail/0123456789abcdef01234567",
            "detail/[0-9a-f]{24}",
        ): "0123456789abcdef01234567",
        ("/detail/0123", "detail/[0-9a-f]{24}"): None,
        ("/flat-1AAAAA/x-2AB3CD", "^(?!.*advice).*-[1-9][0-9A-Z]{5}"): "2AB3CD",
        ("/advice/flat-2AB3CD", "^(?!.*advice).*-[1-9][0-9A-Z]{5}"): None,
        ("/x-11111111/y-22222222", "-[0-9]{8,10}"): "11111111",
        ("/x-123456789012", "-[0-9]{8,10}"): "1234567890",
        ("/x12", r"\d+"): "12",
        ("/flat/", "flat/"): "",
    }
    assert_column_results(
        spark,
        "struct<url:string,pattern:string>",
        urls.listing_id("v.url", "v.pattern"),
        cases,
    )


# Synthetic HTML fragments, concatenated at random to build test documents.
HTML_FRAGMENTS = [
    "<a href='/1'>",
    '<A\nHREF = "/2?a&amp;b">',
    "<a href=/3/ rel=x>",
    "<a href=/4/>",
    "</a>",
    '<a title="a > b" href="5">',
    "<a href='6' HREF=\"7\">",
    "<a href>",
    '<a href="">',
    "<a>",
    '<a data-href="8">',
    '<area href="9">',
    '<abbr href="9">',
    '<a hreflang="x" href=" 10 ">',
    "<!-- <a href='11'> -->",
    "<script>'<a href=12>'</script>",
    "<STYLE><a href=13></Style>",
    "<img alt='<a href=14>'>",
    "<img alt='<!--'>",
    '<a title=" href=15">',
    "<a x='1'href='16'/>",
    '<a href="&#47;&#x2F;&#X1F3E1;&#0047">',
    '<a href="&amp;lt;&lt;&quot;&apos;&">',
    "1 < 2 ",
    '<a href="&#0;&#xD800;&#99999999999;&#128;">',
    '<a href="it\'s">',
    "<!DOCTYPE html>",
    "ö\n",
]
TRUNCATED_HTML_SUFFIXES = [
    "",
    "<a href='open",
    "<a href=open",
    "<!-- <a href=17>",
    "<script><a href=18>",
    "<",
]


def test_extract_hyperlinks_matches_reference_parser(spark):
    rng = random.Random(3)
    documents = [
        "".join(rng.choices(HTML_FRAGMENTS, k=12)) + rng.choice(TRUNCATED_HTML_SUFFIXES)
        for _ in range(300)
    ]
    assert_column_results(
        spark,
        "string",
        html.extract_hyperlinks("v"),
        {d: tuple(pages.Page(d).links) for d in documents},
    )


def test_extract_hyperlinks_handles_large_and_malformed_pages(spark):
    documents = [
        fragment * 100_000
        for fragment in ("<a href=x>", "<a ", "<!--", "<script>", "<b x='", "<")
    ]
    counts = evaluate_column(
        spark, "v string", zip(documents), size(html.extract_hyperlinks("v"))
    )
    assert counts == [100_000, 0, 0, 0, 0, 0]


def test_extract_first_table(spark):
    page = """<!-- <thead><tr><th>no</th></tr></thead> --><script>"<tbody>"</script>
        <table><THEAD><tr><th class="a>b"> A</th><th><i>B</i></th><th> A</th></tr></THEAD>
        <tbody><tr><th>1</th><td>&lt;b&gt;<!-- </td> --></td><td></td><td>4</td></tr>
        <tr><td>5 < 6</td></tr><tr></tr></tbody></table>
        <table><thead><tr><th>C</th></tr></thead><tbody><tr><td>7</td></tr></tbody></table>"""
    tables_df = frame(spark, "v string", [(page,)]).select(
        html.extract_first_table("v").alias("v")
    )
    rows_df = tables_df.select(
        html.extract_table_header("v").alias("header"),
        explode(html.extract_table_body("v")).alias("cells"),
    )
    records = [
        record
        for (record,) in rows_df.select(
            html.build_table_record("header", "cells")
        ).collect()
    ]
    assert (
        records
        == [{" A": "", "B": "<b>"}, {" A": "5 < 6"}, {}]
        == pages.Page(page).records
    )


def test_json_escaped_length(spark):
    samples = ["", "plain/", '"\\\b\f\n\r\t', "\0\x1f\x7f\x80ö ￿", "🏡", "ab🏡" * 9000]
    expected = {sample: len(json.dumps(sample)) - 2 for sample in samples}
    assert_column_results(spark, "string", text.json_escaped_length(col("v")), expected)


def test_whitespace_trimming_and_number_parsing(spark):
    trim_cases = {"　\xa0 a b\r\n\x85": "a b", "​a": "​a", " \t": "", None: None}
    assert_column_results(spark, "string", text.trim_whitespace("v"), trim_cases)
    invalid_cases = dict.fromkeys(
        ["", "1,5", "NaN", "Infinity", "1d", "0x1p3", "١", None]
    )
    assert_column_results(
        spark,
        "string",
        text.to_number("v"),
        {"+1e2": 100, "-.5": -0.5, **invalid_cases},
    )
    decimal_cases = {
        "-07.50": -7.5,
        **dict.fromkeys(["1e2", "+1", "1.", ".5", "1\n"]),
        **invalid_cases,
    }
    assert_column_results(
        spark, "string", text.to_number("v", text.DECIMAL_PATTERN), decimal_cases
    )


def test_format_duration_splits_units_before_rounding(spark):
    cases = {
        3661.5: "01:01:01.5000",
        59.99996: "00:00:60.0000",
        360_000.00005: "100:00:00.0001",
    }
    assert_column_results(
        spark, "double", times.format_duration("v"), {**cases, None: None}
    )


def test_timestamp_ntz_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 3)
    format_cases = {dst_gap_time.replace(microsecond=999_999): "31.03.2024 02:30:03"}
    assert_column_results(
        spark, "timestamp_ntz", times.format_day_first("v"), format_cases
    )
    assert_column_results(
        spark,
        "timestamp_ntz",
        times.hour_start("v"),
        {dst_gap_time: datetime(2024, 3, 31, 2)},
    )
    invalid_inputs = [
        "30.02.2024 10:00:00",
        "1.3.2024 10:00:00",
        "01.03.2024 24:00:00",
        "2024-03-01",
    ]
    parse_cases = {"31.03.2024 02:30:03": dst_gap_time, **dict.fromkeys(invalid_inputs)}
    assert_column_results(spark, "string", times.parse_day_first("v"), parse_cases)


def test_wkb_encodes_doubles_bit_for_bit(spark):
    rng = random.Random(4)
    values = [
        0.0,
        5e-324,
        1.7976931348623157e308,
        *(2.0**n for n in range(-1074, 1024)),
    ]
    values += [
        math.nextafter(value, toward) for value in values for toward in (0, 1e308)
    ]
    values += [rng.uniform(0, 1e7) for _ in range(500)]
    expected = {(v, -v): struct.pack(">BIdd", 0, 1, v, -v) for v in values}
    assert_column_results(spark, POINT, wkb.point_wkb("v"), {**expected, None: None})


def test_area_preserves_precision_far_from_origin(spark):
    def make_square(side):
        corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
        return tuple((699_999.3 + x, 9_299_999.7 + y) for x, y in corners)

    cases = {
        ((make_square(0.5), make_square(0.125)),): 0.234375,
        ((make_square(2)[::-1],),): 4,
        (): 0,
    }
    assert_column_results(spark, MULTI_POLYGON, geometry.area("v"), cases)


def test_segment_intersects_box(spark):
    intersecting_lines = [
        ((1, 1),),
        ((-1, 1), (3, 1)),
        ((-1, 1), (1, 3)),
        ((-5, 2), (5, 2)),
    ]
    disjoint_lines = [
        ((3, 1),),
        ((-1, 1.5), (0.5, 3)),
        ((-1, -1), (3, -1), (3, 3), (-1, 3), (-1, -1)),
    ]
    cases = {
        **dict.fromkeys(intersecting_lines, True),
        **dict.fromkeys(disjoint_lines, False),
    }
    for line, expected in cases.items():
        segments = zip((line[0], *line), line)
        intersects = geometry.segment_intersects_box(Box(0, 0, 2, 2))
        assert (
            any(evaluate_column(spark, f"a {POINT}, b {POINT}", segments, intersects))
            == expected
        )
