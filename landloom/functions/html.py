"""Extract links and tables from HTML pages.

The regexes consume a page token by token (text, comment, script, style, tag), so markup inside
comments, scripts and attribute values is never matched as a tag. Tokens match without backtracking
and may be terminated by the end of input, so matching takes linear time even on truncated pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    decode,
    expr,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_ATTRIBUTE_VALUE}"
_TAG_END = rf"(?:[\s/]++|{_ATTRIBUTE})*+>?+"
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!->))*+(?:-->)?+)"
_RAW_TEXT = "|".join(
    rf"{name}{_TAG_NAME_END}{_TAG_END}(?:[^<]+|<(?!/{name}[\s/>]))*+"
    for name in ("script", "style")
)
_MARKUP = rf"<(?:{_COMMENT}|[/!?][^>]*+>?+|{_RAW_TEXT}|[a-z][^\s/>]*+{_TAG_END})"

_NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
_CHARACTER_REFERENCE = "|".join([r"&#\d+;?", r"&#[xX]\p{XDigit}+;?", *_NAMED_ENTITIES])

# HTML interprets code points 128 to 159 as Windows-1252 bytes.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def _skip_to_tag_pattern(tag: str) -> str:
    """Build a regex that consumes all tokens before the next tag whose name matches ``tag``."""
    return rf"(?:[^<]+|(?!<(?:{tag}){_TAG_NAME_END})(?:{_MARKUP}|<))*+"


def _extract_inner_html(html: Column | str, name: str, anchor: str = r"\G") -> Column:
    """Extract the inner HTML of every ``name`` element, or only the first with anchor ``\\A``."""
    pattern = rf"(?i){anchor}{_skip_to_tag_pattern(name)}<{name}{_TAG_END}({_skip_to_tag_pattern('/?' + name)})"
    return regexp_extract_all(html, lit(pattern), 1)


def _decode_reference(reference: Column) -> Column:
    digits = regexp_extract(reference, r"^&#[xX]?0*(\p{XDigit}{1,7});?$", 1)
    code = (
        when(reference.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    # Prepend a byte-order mark (BOM) so the decoder cannot mistake the code point for a BOM.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    entity_map = create_map(
        [lit(text) for pair in _NAMED_ENTITIES.items() for text in pair]
    )
    return coalesce(
        try_element_at(entity_map, reference),
        when(code.between(128, 159), substring(lit(_CP1252_CHARACTERS), code - 127, 1)),
        when(
            code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF),
            decode(utf32, "UTF-32"),
        ),
        lit("\N{REPLACEMENT CHARACTER}"),
    )


def decode_references(text: Column) -> Column:
    """Decode numeric character references and the five predefined XML entities, non-recursively."""
    references = regexp_extract_all(text, lit(_CHARACTER_REFERENCE), 0)
    characters = transform(references, _decode_reference)
    parts = zip_with(
        split(text, _CHARACTER_REFERENCE), characters, lambda a, b: concat_ws("", a, b)
    )
    return when(text.contains("&"), array_join(parts, "")).otherwise(text)


def extract_hyperlinks(html: Column | str) -> Column:
    """Extract the decoded ``href`` of every ``a`` start tag that has one, in document order."""
    # A repeated group keeps its last capture, so the last of any duplicate href attributes is used.
    anchor = rf"<a(?:[\s/]++|(href(?=[\s/>=]){_ATTRIBUTE_VALUE})|{_ATTRIBUTE})*+>"
    attributes = regexp_extract_all(
        html, lit(rf"(?i)\G{_skip_to_tag_pattern('a')}{anchor}"), 1
    )
    value_pattern = r"""(?is)\Ahref\s*+=?+\s*+(["']?+)(.*)\1\z"""
    values = transform(
        array_remove(attributes, ""),
        lambda href: regexp_extract(href, value_pattern, 2),
    )
    return transform(values, decode_references)


def _extract_cell_texts(html: Column, name: str) -> Column:
    cells = _extract_inner_html(html, name)
    texts = transform(cells, lambda cell: regexp_replace(cell, f"(?i){_MARKUP}", ""))
    return transform(texts, decode_references)


def extract_first_table(html: Column | str) -> Column:
    """Extract the HTML spanning the first ``thead`` and ``tbody``; empty if either is missing."""
    table_pattern = "|".join(
        f"(?=<{first}){_MARKUP}{_skip_to_tag_pattern(second)}<{second}{_TAG_END}{_skip_to_tag_pattern('/?' + second)}"
        for first, second in (("thead", "tbody"), ("tbody", "thead"))
    )
    return regexp_extract(
        html, rf"(?i)\A{_skip_to_tag_pattern('thead|tbody')}({table_pattern})", 1
    )


def extract_table_header(table: Column | str) -> Column:
    """Extract the text of each ``th`` cell in the first ``thead``; null without a ``thead``."""
    return _extract_cell_texts(get(_extract_inner_html(table, "thead", r"\A"), 0), "th")


def extract_table_body(table: Column | str) -> Column:
    """Extract the cell texts of each row in the first ``tbody``; null without a ``tbody``."""
    rows = _extract_inner_html(get(_extract_inner_html(table, "tbody", r"\A"), 0), "tr")
    return transform(rows, lambda row: _extract_cell_texts(row, "t[dh]"))


def build_table_record(header: str, cells: str) -> Column:
    """Map headers to cells, truncating to the shorter array. Duplicate keys keep the last value."""
    keys = f"slice({header}, 1, array_size({cells}))"
    last_values = f"""transform(array_distinct({keys}), name ->
        {cells}[int(size({keys}) - array_position(reverse({keys}), name))])"""
    return expr(f"""IF(array_distinct({header}) = {header},
               map_from_arrays({keys}, slice({cells}, 1, size({header}))),
               map_from_arrays(array_distinct({keys}), {last_values}))""")
