"""Unit tests for column expressions. All names, numbers and malformed strings are synthetic."""

import html as standard_html
import random
import re
import time
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plazaflow.functions import dates, html, numbers, plazas, sheets, text
from plazaflow.settings import overridden
from plazaflow.sources.schemas import TEXT, build_schema
from tests.helpers import make_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on strings and returns an {input: result} dict."""

    def evaluate(expression, texts) -> dict:
        df = make_df(
            spark, build_schema(text=TEXT), ({"text": value} for value in texts)
        ).repartition(2)
        return dict(df.select("text", expression(F.col("text"))).collect())

    return evaluate


def generate_random_texts(fragments, count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments + 1)))
        for _ in range(count)
    ]


def table_cells(table):
    """Parse an HTML table into rows of cell values."""
    rows = sheets.rows_of(html.table_sheet(table))
    return F.transform(
        rows, lambda row: F.transform(sheets.cells_of(row), sheets.value_of)
    )


def cell_value(content):
    return table_cells(F.format_string("<tr><td>%s</td></tr>", content))[0][0]


def test_extract_first_group_distinguishes_no_match_from_empty_match(apply):
    expected = {"a=1 a=2": "1", "a=": "", "b": None, None: None}
    assert (
        apply(lambda value: text.extract_first_group(value, "a=([0-9]*)"), expected)
        == expected
    )


def test_first_digit_run_stops_at_any_separator(apply):
    expected = {
        "Rs. 1,234.56 Cr (As on 2023)": "1",
        "540.97": "540",
        "007 x": "007",
        "x १२3": "१२3",
        "NA": None,
    }
    assert apply(numbers.first_digit_run, expected) == expected


def test_strips_only_commas_used_as_thousands_separators(apply):
    expected = {
        "1,234,567.5": "1234567.5",
        "12,34,567": "1234567",
        "१,२३४": "१२३४",
        None: None,
    }
    expected |= {
        value: value for value in ["1,5", "12,34", "2008,2009", "7, 100", ",100"]
    }
    assert apply(numbers.without_thousands_separators, expected) == expected


def test_digits_value_parses_unicode_digits(apply):
    expected = {"430": 430, "१२": 12, "٤2": 42, "𝟙𝟡": 19, "0" * 40 + "7": 7}
    expected |= {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert apply(numbers.digits_value, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_truncated_int_rounds_toward_zero_and_never_raises(spark, apply, ansi):
    expected = {
        "540.97": 540,
        " 12\t": 12,
        "-0.9": 0,
        ".5": 0,
        "-7.9": -7,
        "5.": 5,
        "2147483647.9": 2**31 - 1,
    }
    expected |= dict.fromkeys(
        [
            "NA",
            "12abc",
            "1e3",
            "3000000000",
            "-2147483649",
            "1,234",
            "+",
            ".",
            "",
            "१२",
            None,
        ]
    )
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(numbers.truncated_int, expected) == expected


def test_truncated_int_matches_non_ansi_cast(spark, apply):
    texts = generate_random_texts([*"0123456789", *" +-.,e", "21474836"], 5_000, 5)
    actual = apply(lambda value: F.zeroifnull(numbers.truncated_int(value)), texts)
    with overridden(spark, {"spark.sql.ansi.enabled": "false"}):
        assert actual == apply(lambda value: F.zeroifnull(value.cast("int")), texts)


def test_money_requires_full_match(apply):
    expected = {"85": Decimal("85"), "2,775.5": Decimal("2775.50"), "0": Decimal("0")}
    expected |= dict.fromkeys(
        ["-", "Exempt", "Rs. 85", " 85", "85\n", "85.123", "1234567890", "", None]
    )
    assert apply(numbers.money, expected) == expected


def test_site_date_requires_valid_date_in_site_format(apply):
    expected = {
        "05-March-2022": date(2022, 3, 5),
        "29-FEB-2020": date(2020, 2, 29),
        "01-may-1900": date(1900, 5, 1),
    }
    expected |= dict.fromkeys(
        [
            "31-February-2020",
            "5-Mar-2020",
            "05/03/2020",
            "05-Marc-2020",
            "31-Dec-1899",
            "",
        ]
    )
    assert apply(dates.site_date, expected) == expected


def test_plaza_number_uses_first_exactly_matching_query_parameter(apply):
    expected = {
        "/p?TollPlazaID=430": 430,
        "/p?OldTollPlazaID=1&TollPlazaID=2&TollPlazaID=3#top": 2,
        "/a b?x=%zz&TollPlazaID=007": 7,
        "/p?TollPlazaID=4b&TollPlazaID=5": None,
        "/p?TollPlazaID&TollPlazaID=5": None,
        "/p?tollplazaid=4": None,
        "/p#x?TollPlazaID=4": None,
        "/p?next=/q?TollPlazaID=4": None,
        f"/p?TollPlazaID={2**63}": None,
    }
    assert apply(plazas.plaza_number, expected) == expected


def test_parses_type_name_and_count_column_from_heading(apply):
    def parse_heading(heading):
        raw_type = plazas.operation_type(heading)
        column = plazas.count_column(
            plazas.type_name(plazas.normalize_operation_type(raw_type))
        )
        return F.array(raw_type, plazas.plaza_name(heading, raw_type), column)

    expected = {
        "Tavo (BOT(Toll))": ["BOT(Toll", "Tavo", "TotNoOfBOT"],
        "Tavo (Old) (BOT (Toll))": ["BOT (Toll", "Tavo (Old)", "TotNoOfBOT"],
        "Tavo (Km 12) (Public Funded)": [
            "Public Funded",
            "Tavo",
            "TotNoOfPublicFunded",
        ],
        "A-B (Né) (Ext) (Annuity)": ["Annuity", "A-B (Né)", "TotNoOfAnnuity"],
        "BOT Gate (BOT)": ["BOT", "Gate", "TotNoOfBOT"],
        "\n\N{NO-BREAK SPACE}Vel  (OMT 12)": ["OMT 12", "Vel", "TotNoOfOMTUnknown"],
        "Vel (12.5)": ["12.5", "Vel", "TotNoOfUnknown.Unknown"],
        "(X) (BOT)": ["BOT", "X)", "TotNoOfBOT"],
        " (BOT)": ["BOT", "", "TotNoOfBOT"],
        "(BOT)": ["BOT", None, "TotNoOfBOT"],
        "Tavo (BOT": ["BOT", None, "TotNoOfBOT"],
        "Tavo ()": [None, None, None],
        "Tavo": [None, None, None],
    }
    assert apply(parse_heading, expected) == expected


def test_folded_name_normalizes_case_whitespace_entities_and_unicode(apply):
    expected = {
        " A&nbsp;&amp;\tB ": "a & b",
        "E\N{COMBINING ACUTE ACCENT}m": "ém",
        "Ém": "ém",
    }
    expected |= {"&amp;lt;": "&lt;", None: None}
    assert apply(plazas.folded_name, expected) == expected


def test_entities_are_decoded_once_matching_stdlib(apply):
    fragments = [
        "&amp;",
        "&lt;",
        "&nbsp;",
        "&#39;",
        "&#x20B9;",
        "&#128663;",
        "&eacute;",
        "&zzz;",
        "& ",
        "lt;",
        "x",
        "🚗",
    ]
    texts = generate_random_texts(fragments, 500, 6)
    assert apply(html.decode_entities, texts) == {
        value: standard_html.unescape(value) for value in texts
    }


def test_invalid_entities_are_left_unchanged(apply):
    texts = ["&#0;", "&#xD800;", "&#1114112;", "&#99999999999;", "&#;", "&"]
    assert apply(html.decode_entities, texts) == {value: value for value in texts}


def test_extracts_visible_cell_text(apply):
    expected = {
        " Car ": "Car",
        "162.51<BR/>(As  on\n2023)": "162.51 (As on 2023)",
        "<b>8</b><i title='a > b'>5</i>": "85",
        "a < b > c": "a < b > c",
        "&lt;JV&gt; &amp;amp;": "<JV> &amp;",
        "x\N{EM SPACE}&nbsp;y": "x y",
        "na": "na",
    }
    expected |= dict.fromkeys(["", " ", "&nbsp;", "<b> N/A </b>", "NA", "None", "nan"])
    assert apply(cell_value, expected) == expected


def test_class_matching_is_whole_token_and_case_sensitive(apply):
    matching = [
        'class="t"',
        "CLASS = 'a t b'",
        "class=t",
        'id="x>y"\nclass="a\tt" width=1',
        'hidden class="t"',
    ]
    non_matching = [
        'class="t-nav"',
        'class="T"',
        'data-class="t"',
        "title=\" class='t' \"",
        'class="a" id="t"',
        "",
    ]
    expected = {
        f"<TABLE {attributes}>x</table >": ["x"] * (attributes in matching)
        for attributes in matching + non_matching
    }
    assert (
        apply(lambda markup: html.elements(markup, "table", "t"), expected) == expected
    )


def test_table_cells_match_reference_parser_on_random_markup(apply):
    def extract_visible_text(cell: str) -> str | None:
        visible_text = " ".join(
            standard_html.unescape(
                re.sub("<[^>]*>", "", cell.replace("<br>", " "))
            ).split()
        )
        return None if visible_text in ("", *html.MISSING_VALUE_TEXTS) else visible_text

    def reference_table_cells(table: str) -> list:
        rows = re.findall(r"(?is)<tr(?: [^>]*)?>(.*?)</tr ?>", table)
        return [
            [
                extract_visible_text(cell)
                for cell in re.findall(r"(?is)<t[dh](?: [^>]*)?>(.*?)</t[dh]>", row)
            ]
            for row in rows
        ]

    tags = [
        "<tr>",
        "<TR a='1'>",
        "</tr>",
        "</TR >",
        "<tr><td>",
        "</td><td>",
        "</td></tr>",
    ]
    tags += ["<td>", "<th b>", "</td>", "</TH>"]
    contents = ["<thead>", "<track>", "<br>", "<b>", "x", "NA", " ", "\t", "\n"]
    contents += ["&nbsp;", "&amp;", "&#10;", "&#9;", "é"]
    tables = generate_random_texts(tags + contents, 3_000, 24)
    well_formed = generate_random_texts(
        ["</td><td>", "</td></tr><tr><th>", *contents[4:]], 2_000, 10
    )
    tables += [f"<tr><td>{cells}</td></tr>" for cells in well_formed]
    assert apply(table_cells, tables) == {
        table: reference_table_cells(table) for table in tables
    }


def test_parses_unclosed_tags_in_linear_time(apply):
    tables = [
        f"<tr>{fragment * 100_000}</tr>"
        for fragment in ("<td>", "<tr>", "<td ", '<td a="')
    ]
    tables += ["<tr><td>a b</td></tr>" * 50_000, f"<tr>{'<td>a b</td>' * 50_000}</tr>"]
    tables += [
        f"<tr><td>{fragment * 100_000}</td></tr>"
        for fragment in ("<b ", "<b>", " ", "&amp;")
    ] + ["<tr>" * 100_000]
    start_time = time.monotonic()
    assert len(apply(table_cells, tables)) == len(tables)
    assert time.monotonic() - start_time < 20
