"""Small tables of edge cases: duplicates, ties, a hot plaza key, extreme ids and malformed text.

All data is synthetic, and much of it is deliberately corrupted.
"""

import random
from datetime import datetime, timedelta

from tests import site

HOT_PLAZA = 3
PLAZA_NUMBERS = [*range(1, 25), 0, 2**40, 2**63 - 1]
PLAZA_NAMES = [
    "Tavo",
    "Tavo (Old)",
    "Émbel",
    "Émbel",
    "A &amp; B",
    "A & B",
    "Kir Vel",
    "kir  vel ",
    "𝒵eth",
    "ｚ",
]
STATES = ["Orvessa", "Orvessa", "Orvessa ", "ORVESSA", "", "Mérovath", "𝒵", "ｚ"]
OPERATION_TYPES = [
    "BOT(Toll",
    "BOT (Toll",
    "Public Funded",
    "OMT 12",
    "OMT",
    "41.5",
    "Annuity",
    "a`b",
    " ",
    "X १",
]
MEASURE_VALUES = [
    *["7", "12", "40", "007", "0", "540", "900", "999999999"] * 4,
    *[None, "", " ", "NA", "540.97", " 12\t", "-0.9", ".5", "5.", ".", "+", "+3"],
    *["1,234", "1e3", "12abc", "12\n", "5.00"],
    *[
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "1234567890",
        "१२",
        "Rs. 5",
        "0" * 30 + "1",
    ],
]
FEES = [
    *["80", "85", "85.00", "85.5", "90", "95", "100"] * 3,
    *[
        None,
        "-",
        "Exempt",
        "Rs. 85",
        "0",
        "850",
        "2,775.00",
        ",5",
        " 85",
        "85\n",
        "85.123",
        "999999999.99",
        "८५",
    ],
]
DATES = [
    *["05-March-2022", "05-Mar-2022", "29-FEB-2020", "01-may-1900", "31-December-2031"]
    * 2,
    *[
        None,
        "",
        "29-Feb-2021",
        "5-Mar-2020",
        "05/03/2020",
        "05-Sept-2020",
        "31-Dec-1899",
    ],
    *["00-Mar-2020", "05-Mar-2020 "],
]
OPERATORS = [
    None,
    "",
    " ",
    "Velmor Ltd.",
    " velmor ltd.",
    "VELMOR LTD.\t",
    "M/s Velmor Limited",
    "Ödin Roads",
    "-",
]
HIGHWAYS = ["NH-12", "NH 12", "12", "12A", "12a", "NH-7 (old 12)", "", "State road"]
LOCATIONS = [
    "Km 12.400",
    "Km 12+400",
    "km. 12",
    "KM  7.5 near X",
    "Km 1234567.8",
    "Km 3.14159",
    "km x km9",
    "",
    "Ch 4",
]
STRETCHES = [
    *["A - B", "B - A", "B - C", " C  -  D", "E - F"],
    *["E - E", "A - - B", "A - B - C", " - G", "A-B", "", "𝒵 - ｚ"],
]
HEADINGS = [
    *["{} (BOT(Toll))", "{} (Public Funded)", " {}  (OMT 12)", "{} (bot(Toll))"] * 3,
    *[
        "{} (Km 12) (41.5)",
        "<b>{}</b> (Ré) (Annuity)",
        "{}",
        "{} ()",
        "(BOT)",
        " (X) (BOT)",
    ],
    *["{} (Old (BOT", "BOT {} (BOT)"],
]

# One hour before the spring DST transition in New York, to expose accidental conversions through that time zone.
FIRST_CRAWL_TIME = datetime(2023, 3, 12, 1, 0)
DELAY_SECONDS = [
    0,
    0,
    1,
    299.5,
    300,
    300.000001,
    601,
    3600,
    3600.5,
    4000,
    5400,
    7300,
    86_400 * 70,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    page_ids = iter(rng.sample(range(-50, 9_000), 2_000))

    def choose_plaza() -> tuple[int, str]:
        number = HOT_PLAZA if rng.random() < 1 / 3 else rng.choice(PLAZA_NUMBERS)
        return number, (
            PLAZA_NAMES[number % len(PLAZA_NAMES)]
            if rng.random() < 0.8
            else rng.choice(PLAZA_NAMES)
        )

    def add_delay(timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=rng.choice(DELAY_SECONDS))

    def make_fetch_fields(crawl_ids: list[int]) -> dict:
        crawl_id = rng.choice(crawl_ids)
        return {
            "crawl_id": crawl_id,
            "fetched_at": add_delay(
                FIRST_CRAWL_TIME + timedelta(days=61 * crawl_ids.index(crawl_id))
            ),
        }

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 20
        rng.shuffle(rows)
        return rows

    def make_listing_row_html() -> str:
        number, name = choose_plaza()
        link_id = rng.choice([number] * 12 + ["", "१२", "𝟙7", 2**63, "0" * 25 + "5"])
        row = site.listed(link_id, name, rng.choice(STATES))
        corruptions = [
            *[("", "")] * 12,
            *[
                ("<td>1</td>", ""),
                ("</tr>", "<td></td></tr>"),
                ("<tr>", "<TR>"),
                ("<td>Km", "<td class=k>Km"),
            ],
            *[
                ("'> ", "'>"),
                ("</a>", "\n</a>"),
                ("</a>", "\r</a>"),
                ("</td>", "</td>\r\n"),
                ("</tr>", ""),
            ],
        ]
        return row.replace(*rng.choice(corruptions))

    def make_response_row(response_id: int) -> dict:
        row = site.response_row(
            response_id,
            *(make_listing_row_html() for _ in range(rng.randrange(12))),
            **make_fetch_fields([7, 8]),
        )
        bodies = [None, "", " ", "Busy", "[]", "7", "null"]
        bodies += ['{"d":7}', '{"d":null}', '{"d":""}', '{"D":"x"}', '{"d":["x"]}']
        malformed_bodies = [
            *bodies,
            row["body"][:-9],
            row["body"] + "x",
            f"[{row['body']}]",
        ]
        return (
            {**row, "body": malformed_bodies[response_id]}
            if response_id < len(malformed_bodies)
            else row
        )

    def make_page_row() -> dict:
        number, name = choose_plaza()
        fees = [
            rng.sample([*site.FEE_ROWS[0], "Single", "Night", ""], rng.randrange(7))
        ]
        fees += [
            [
                rng.choice(["Car", "85", "", "NA", "&nbsp;"])
                for _ in range(rng.randrange(8))
            ]
            for _ in range(3)
        ]
        values = ["N/A", "", "1,234.5<br/>(9)", "/ ९८", "&amp;lt;"]
        values += ["(As on 01-May-2020) 5", "०१-May-२०२०", " A\n B/C/1"]
        sampled_details = (
            detail for detail in site.PLAZA_DETAILS.items() if rng.random() > 0.01
        )
        details = [
            [label, rng.choice([value] * 9 + values)]
            for label, value in sampled_details
        ]
        details += rng.choice(
            [
                [],
                [],
                [["Fee Rule", "1"], ["Fee Rule"]],
                [[], ["", "x"], ["Lanes", "8", "9"]],
            ]
        )
        markup = site.page_html(
            rng.choice(HEADINGS).format(name),
            rng.choice([site.FEE_ROWS, fees]),
            details,
        )
        corruptions = [
            *[("", "")] * 9,
            *[
                ("td>", "TH>"),
                ("<tr>", "\n<tr class='a'>"),
                ('"', "'"),
                ('tbl"', 'tbl-nav"'),
                ("PA15", "x PA15 y"),
            ],
            *[
                ("PA15", "PA150"),
                ("</lable>", ""),
                ("85</td>", "85"),
                ("<p>", "<pre><p>"),
            ],
            *[("<div", "<!-- <p> --><div")],
            *[
                ("</table><", "</table><!--<"),
                ("</div>", site.info_table_html([["third"]])),
                ("class=", "CLASS = "),
            ],
        ]
        markup = rng.choice(
            [markup.replace(*rng.choice(corruptions))] * 20
            + [None, "", markup[:300], markup[:700]]
        )
        url_id = rng.choice(
            [number] * 25
            + ["", "7b", "१२", 2**63, f"{number}&TollPlazaID=9", f"{number}#top"]
        )
        row = site.page(
            next(page_ids), url_id, html=markup, **make_fetch_fields([7, 8, 9])
        )
        return {
            **row,
            "landed_at": add_delay(row["fetched_at"]),
            "http_status": rng.choice([200] * 5 + [None, 503]),
        }

    def make_location_fields() -> dict:
        return {
            "state_name": rng.choice(STATES),
            "nh_no": rng.choice(HIGHWAYS),
            "toll_plaza_location": rng.choice(LOCATIONS),
            "section_stretch": rng.choice(STRETCHES),
        }

    def make_revenue_row() -> dict:
        measures = [
            "capital_cost_cr",
            "cumulative_toll_revenue_cr",
            "design_capacity_pcu",
            "traffic_pcu_day",
        ]
        is_typical = rng.random() < 0.6
        return site.revenue_row(
            next(page_ids),
            *choose_plaza(),
            **make_fetch_fields([1, 2, 3, 5, 6]),
            **{column: rng.choice(MEASURE_VALUES) for column in measures},
            target_traffic_pcu_day=rng.choice(MEASURE_VALUES + ["901"] * 99),
            operation_type=(
                OPERATION_TYPES[0]
                if is_typical
                else rng.choice([*OPERATION_TYPES, "bot"])
            ),
            concessionaire=(
                None if is_typical else rng.choice([*OPERATORS, "Long " * 8_000])
            ),
            fee_rule=None if is_typical else "2008",
            date_of_fee_notification=rng.choice(DATES),
            commercial_operation_data=rng.choice(DATES + [None] * 40),
            concessions_period=rng.choice(
                [f"{rng.choice(DATES)} to {rng.choice(DATES)}"] * 4 + [None, "20 Years"]
            ),
        )

    def make_fee_rows(revenue_row: dict) -> list[dict]:
        fetch_fields = {
            column: revenue_row[column] for column in ("crawl_id", "fetched_at")
        }
        if rng.random() < 0.05:
            fetch_fields["fetched_at"] += timedelta(microseconds=1)
        vehicles = ["Car", "Car", "Car", "Bus", "CAR", "", None]
        mismatches = [{}] * 40 + [
            {"plaza_num": HOT_PLAZA},
            {"fetched_at": FIRST_CRAWL_TIME},
            {"crawl_id": 2},
        ]
        return [
            site.fee_row(
                revenue_row["page_id"],
                revenue_row["plaza_num"],
                row_index,
                **fetch_fields,
            )
            | {
                "vehicle_type": rng.choice(vehicles),
                "single_fee": rng.choice(FEES),
                "local_fee": rng.choice(FEES),
            }
            | rng.choice(mismatches)
            for row_index in rng.sample([*range(6), 63, 64, 2**40], rng.randrange(5))
        ]

    def make_merged_rows() -> list[dict]:
        page_id, (number, _), fetch_fields = (
            next(page_ids),
            choose_plaza(),
            make_fetch_fields([1, 2, 4]),
        )
        measures = [
            "capital_cost",
            "cumulative_toll_revenue",
            "design_capacity",
            "traffic",
            "target_traffic",
        ]
        values = [0, -5, 1, 7, 7, 40, 100, 999_999_999, 2**31 - 1, -(2**31)]
        return [
            site.merged_row(
                page_id,
                number,
                **fetch_fields,
                **make_location_fields(),
                **{column: rng.choice(values) for column in measures},
            )
            | {
                "operation_type": rng.choice(OPERATION_TYPES).replace("(Toll", ""),
                "name_of_operator": rng.choice(OPERATORS),
            }
            | {"toll_plaza_name": rng.choice(PLAZA_NAMES)}
            for _ in range(rng.choice([1, 1, 2, 5]))
        ]

    revenue_rows = [make_revenue_row() for _ in range(320)]
    listing = [
        site.listing_row(*choose_plaza(), **make_location_fields()) for _ in range(60)
    ]
    listing += [
        site.listing_row(1, None),
        site.listing_row(99, None),
        site.listing_row(98),
    ]
    return {
        "crawl_runs": [
            {
                "crawl_id": crawl_id,
                "started_at": FIRST_CRAWL_TIME,
                "finished_at": None if crawl_id % 3 == 0 else FIRST_CRAWL_TIME,
            }
            for crawl_id in range(2, 10)
        ],
        "listing_responses": duplicate_and_shuffle(
            [make_response_row(response_id) for response_id in range(40)][::-1]
        ),
        "plaza_pages": duplicate_and_shuffle([make_page_row() for _ in range(260)]),
        "toll_summary": duplicate_and_shuffle(listing),
        "toll_revenue": duplicate_and_shuffle(revenue_rows[20:]),
        "toll_fees": duplicate_and_shuffle(
            [row for revenue_row in revenue_rows for row in make_fee_rows(revenue_row)]
        ),
        "toll_merged": duplicate_and_shuffle(
            [row for _ in range(150) for row in make_merged_rows()]
        ),
    }
