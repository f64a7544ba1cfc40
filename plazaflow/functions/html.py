"""Read elements and their text out of HTML with native expressions.

The patterns are anchored and never give back what they have passed, so a page costs time in proportion to its
length even when it is cut off or full of tags that never close.
"""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions import sheets
from plazaflow.functions.text import (
    extract_all_groups,
    transform_if_matches,
    extract_first_group,
    is_full_match,
    replace_literals,
)

# The entities that the site escapes names with. The ampersand comes last, so that it starts no new entity.
BASIC_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\N{NO-BREAK SPACE}",
    "&amp;": "&",
}

# Cell texts that stand for "no value".
MISSING_VALUE_TEXTS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Patterns of tag names, and of a table's content that is nothing but rows, cells and text, as most are.
ANY_NAME = r"[a-z][^\s/<>]*+"
CELL = "t[dh]"
SIMPLE_ROWS_PATTERN = r"(?:<tr>(?:<t[dh]>[^<\t\n]*</t[dh]>)++</tr>)*+"

# A map is searched from its start, so the commonest entities come first.
_NAMED_ENTITIES = {"amp": "&", "nbsp": "\N{NO-BREAK SPACE}", "apos": "'"}
_NAMED_ENTITIES |= {name: chr(code) for name, code in name2codepoint.items()}

# A quoted attribute value, which may hold angle brackets.
_QUOTED = r""""[^"]*+"|'[^']*+'"""
# What tells a tag from a less-than sign in the text.
_TAG_START = r"<(?:/?[A-Za-z]|[!?])"
# A tag's attributes and its closing bracket.
_REST_OF_TAG = rf"(?:[^<>=]++|=\s*+(?:{_QUOTED})?+)*+>"
# The same inside a sheet, where a tag cannot reach into the next cell.
_REST_OF_TAG_IN_CELL = r"""(?:[^<>=\t]++|=[^\S\t]*+(?:"[^"\t]*+"|'[^'\t]*+')?+)*+>"""
# Found in a sheet unless all its cells are printable ASCII with single spaces between the words.
_IRREGULAR_WHITESPACE = r"\A(?>[!-~\t\n]*)(?:(?<=[!-~]) [!-~][!-~\t\n]*)*+(?!\z)"


def opening_tag_pattern(name: str, class_token: str | None = None) -> str:
    """Pattern of an opening tag in any case, optionally with the exact ``class_token`` among its classes."""
    if class_token is None:
        return rf"<(?i:{name})(?:>|(?=[\s/]){_REST_OF_TAG})"
    token = rf"\Q{class_token}\E"
    class_is = r"(?i:class)\s*+=\s*+"
    other_attribute = (
        rf"(?!{class_is})[^\s/<>=]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s<>]*+))?+[\s/]*+"
    )
    classes = rf""""(?:[^"]*\s)?{token}(?:\s[^"]*+)?"|'(?:[^']*\s)?{token}(?:\s[^']*+)?'|{token}(?=[\s>])"""
    return rf"<(?i:{name})[\s/]++(?:{other_attribute})*+{class_is}(?:{classes}){_REST_OF_TAG}"


def closing_tag_pattern(name: str) -> str:
    """Pattern of a closing tag in any case."""
    return rf"</(?i:{name})\s*>"


def until_tag_pattern(tag: str) -> str:
    """Pattern of everything before the next ``tag``, or before the end if none follows."""
    return rf"(?>[^<]*)(?:(?!{tag})<[^<]*)*+"


def _lazy_skip_pattern(initials: str) -> str:
    """Pattern of any text, as little as will do. Unlike ``.*?`` it stops only before one of these characters."""
    return f"(?>[^{initials}]*)(?>[{initials}][^{initials}]*)*?"


def _through_tag_pattern(tag: str) -> str:
    """Pattern of everything up to and including the next ``tag``."""
    return f"(?>{_lazy_skip_pattern('<')}{tag})"


def _element_content_pattern(name: str) -> str:
    """Pattern of an element's content, as a group, and of its closing tag."""
    return f"({_lazy_skip_pattern('<')}){closing_tag_pattern(name)}"


def strip_comments(markup: Column) -> Column:
    """Remove comments. One that is never closed hides the rest of the page."""
    return transform_if_matches(
        markup,
        "<!--",
        lambda page: F.regexp_replace(page, r"(?s)<!--.*?(?:-->|\z)", ""),
    )


def elements(markup: Column, name: str, class_token: str | None = None) -> Column:
    """The content of each such element, from its opening tag to the next closing tag. Unclosed ones don't count."""
    return extract_all_groups(
        markup,
        rf"\G{_through_tag_pattern(opening_tag_pattern(name, class_token))}{_element_content_pattern(name)}",
    )


def extract_element_after(markup: Column, landmarks: list[str], name: str) -> Column:
    """The content of the first ``name`` element once each of the ``landmarks`` tag patterns was passed in turn."""
    passed = "".join(map(_through_tag_pattern, [*landmarks, opening_tag_pattern(name)]))
    return extract_first_group(markup, rf"\A{passed}{_element_content_pattern(name)}")


def decode_basic_entities(text: Column) -> Column:
    """Decode just the ``BASIC_ENTITIES``, once."""
    return replace_literals(text, BASIC_ENTITIES)


def decode_entities(text: Column) -> Column:
    """Decode numeric entities and the named ones of HTML 4, once. Unknown ones stay as they are."""
    named = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")

    def decode(piece: Column, position: Column) -> Column:
        end = F.instr(piece, ";")
        name = F.left(piece, end - 1)
        decoded = F.concat(
            F.coalesce(F.try_element_at(named, name), _decode_numeric_entity(name)),
            F.substr(piece, end + 1),
        )
        return F.when(position == 0, piece).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), piece))
        )

    return F.array_join(F.transform(F.split(text, "&"), decode), "")


def _decode_numeric_entity(name: Column) -> Column:
    decimal = extract_first_group(name, r"\A#0*([0-9]{1,7})\z")
    hexadecimal = extract_first_group(name, r"(?i)\A#x0*([0-9a-f]{1,6})\z")
    code = F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).cast("int")
    is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(
        is_character, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    )


def inner_text(markup: Column) -> Column:
    """The markup without tags and with entities decoded; white space stays as it is."""
    return decode_entities(F.regexp_replace(markup, _TAG_START + _REST_OF_TAG, ""))


def _any_char_pattern(characters: str) -> str:
    """Pattern that finds one of the characters in a single sweep."""
    return rf"\A(?>[^{characters}]*)(?!\z)"


def replace_sheet_delimiters(markup: Column) -> Column:
    """The markup with spaces for the two characters that a sheet reserves."""
    return F.regexp_replace(markup, r"\G((?>[^\t\n]*))[\t\n]", "$1 ")


def extract_visible_text(sheet: Column) -> Column:
    """From a sheet of cell markup, the sheet of what a reader sees.

    A line break is a space, other tags go, entities are decoded, white space is squeezed and trimmed, and the
    ``MISSING_VALUE_TEXTS`` are emptied.
    """
    text = transform_if_matches(sheet, _any_char_pattern("<"), _strip_cell_tags)
    text = transform_if_matches(text, _any_char_pattern("&"), _decode_cells)
    text = transform_if_matches(text, _IRREGULAR_WHITESPACE, _normalize_cell_whitespace)
    missing_value = rf"(?<=[\t\n])(?:{'|'.join(MISSING_VALUE_TEXTS)})(?=\t)"
    initials = "".join(sorted({missing[0] for missing in MISSING_VALUE_TEXTS}))
    return F.regexp_replace(
        text, rf"({_lazy_skip_pattern(initials)})(?:{missing_value}|\z)", "$1"
    )


def _strip_cell_tags(sheet: Column) -> Column:
    spaced = F.regexp_replace(sheet, rf"<(?i:br)(?=[\s/>]){_REST_OF_TAG_IN_CELL}", " ")
    return F.regexp_replace(spaced, _TAG_START + _REST_OF_TAG_IN_CELL, "")


def _decode_cells(sheet: Column) -> Column:
    # An escaped tab or line feed is white space too, and must not become a separator.
    return decode_entities(F.regexp_replace(sheet, "&#(?i:0*+(?:9|10)|x0*+[9a]);", " "))


def _normalize_cell_whitespace(sheet: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(sheet, r"(?U)[^\S\t\n]+", " "), r" (?:(?=\t)|(?<=[\t\n] ))", ""
    )


def table_sheet(table: Column) -> Column:
    """A table's content as a sheet of ``visible_text``."""
    cells_ended = F.regexp_replace(
        table, "<t[dh]>([^<]*)</t[dh]>(?:</tr>)?+", f"$1{sheets.CELL_END}"
    )
    bare = F.when(
        is_full_match(table, SIMPLE_ROWS_PATTERN),
        F.regexp_replace(cells_ended, "<tr>", sheets.ROW_START),
    )
    rows = F.transform(
        elements(replace_sheet_delimiters(table), "tr"),
        lambda row: sheets.join_cells(elements(row, CELL)),
    )
    return extract_visible_text(bare.otherwise(sheets.join_rows(rows)))
