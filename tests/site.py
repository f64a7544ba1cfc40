"""Test data builders for toll site HTML and crawler rows. All names and phone numbers are synthetic."""

import json
from collections.abc import Iterable, Sequence

from tests.helpers import at

FEE_ROWS = [
    ["Type", "Single", "Return", "Monthly Pass", "Local"],
    ["Car", "85", "130", "2,775", "40"],
    ["Bus", "290", "435", "9,500", "145"],
]
PLAZA_DETAILS = {
    "Date of fee notification": "w.e.f 01-April-2023 to 31-March-2024",
    "Commercial Operation Data": "05-Mar-2012",
    "Fee Rule": "2008 Rule &amp; Amd",
    "Capital Cost of Project (in Rs. Cr.)": "540.97",
    "Cumulative Toll Revenue (in Rs. Cr.)": "Rs. 234.56 (As on 30-Mar-2023)",
    "Concessions Period": "05-Mar-2012 to 04-Mar-2032",
    "Design Capacity (PCU)": "40000",
    "Traffic (PCU/day)": "12034 (2023)",
    "Target Traffic (PCU/day)": "15000",
    "Name of Concessionaire / OMT Contractor": "Velmor Tollways Ltd.",
    "Name / Contact Details of Incharge": "Ral Tovi / 5550001234",
}


def table_row_html(*cells: object) -> str:
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"


def listed(number: object, name: str = "Tavo", state: str = "Orvessa") -> str:
    return table_row_html(
        1,
        state,
        "NH-4",
        f"<a href='plaza?id={number}'> {name}</a>",
        "Km 12",
        "Ard - Bel",
    )


def response_row(response_id: int, *html_rows: str, **columns) -> dict:
    body = json.dumps(
        {"d": "<table><tr><th>Sr No.</th></tr>" + "".join(html_rows) + "</table>"}
    )
    return {
        "response_id": response_id,
        "crawl_id": 1,
        "fetched_at": at(minutes=response_id),
        "body": body,
        **columns,
    }


def info_table_html(rows: Iterable[Sequence[object]]) -> str:
    return (
        '<table class="tollinfotbl">'
        + "".join(table_row_html(*row) for row in rows)
        + "</table>"
    )


def page_html(
    heading: str = "Tavo (BOT(Toll))", fees=FEE_ROWS, facts=PLAZA_DETAILS
) -> str:
    detail_rows = facts.items() if isinstance(facts, dict) else facts
    return f'<div class="PA15"><p><lable>{heading}</lable></p>{info_table_html(fees)}{info_table_html(detail_rows)}</div>'


def _fetch_metadata(page_id: int) -> dict:
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "fetched_at": at(minutes=page_id % 10_000),
    }


def page(page_id: int, number: object = 7, **columns) -> dict:
    fields = {**_fetch_metadata(page_id), **columns}
    url = f"https://tolls.example/plaza?TollPlazaID={number}"
    return {
        "landed_at": fields["fetched_at"],
        "url": url,
        "http_status": 200,
        "html": page_html(),
        **fields,
    }


def listing_row(number: int, name: str | None = "Tavo", **columns) -> dict:
    location = {
        "state_name": "Orvessa",
        "nh_no": "NH-4",
        "toll_plaza_location": "Km 12",
        "section_stretch": "Ard - Bel",
    }
    return {
        "toll_plaza_num": number,
        "toll_plaza_name": name,
        "sr_no": "1",
        **location,
        **columns,
    }


def revenue_row(page_id: int, number: int, name: str = "Tavo", **columns) -> dict:
    return {
        **_fetch_metadata(page_id),
        "plaza_num": number,
        "plaza_name": name,
        "operation_type": "BOT(Toll",
        **columns,
    }


def fee_row(page_id: int, number: int, row_index: int = 0, **columns) -> dict:
    fee = {"row_index": row_index, "vehicle_type": "Car", "single_fee": "85"}
    return {
        **_fetch_metadata(page_id),
        "plaza_num": number,
        "plaza_name": "Tavo",
        **fee,
        **columns,
    }


def merged_row(page_id: int, number: int, **columns) -> dict:
    metrics = {
        "capital_cost": 1,
        "cumulative_toll_revenue": 2,
        "design_capacity": 3,
        "traffic": 4,
        "target_traffic": 5,
    }
    return {
        **listing_row(number),
        **revenue_row(page_id, number, operation_type="BOT"),
        **metrics,
        **columns,
    }
