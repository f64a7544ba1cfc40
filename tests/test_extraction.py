"""Test extraction from responses and pages with known contents. The malformed bodies and markup are synthetic."""

from plazaflow.plans import listing, page_contents, pages
from plazaflow.sources import schemas
from tests import site
from tests.helpers import assert_same_rows, at, make_df, read_table, to_sorted_tuples


def test_listing_rows_preserve_text_and_position(spark):
    rows = [
        site.table_row_html(
            " 1",
            "Osk &amp; Vel",
            "",
            "<a href='plaza?id=430'> Tavo </a>",
            "Km\n12",
            "A - B",
        ),
        site.table_row_html(2, "short"),
        site.table_row_html(
            3, "S", "N", "<a class='c2' href='plaza?id=9'>Tavo</a>", "L", "T"
        ),
    ]
    responses_df = make_df(spark, schemas.RESPONSES, [site.response_row(5, *rows)] * 2)
    assert to_sorted_tuples(listing.extract_listed_plazas(responses_df)) == [
        (5, 1, 1, " 1", "Osk &amp; Vel", "", "Km\n12", "A - B", 430, "Tavo "),
        (5, 3, 1, "3", "S", "N", "L", "T", 2, None),
    ]


def test_every_grid_row_is_extracted_or_rejected(spark):
    rows = [
        site.listed(1),
        site.table_row_html(1),
        site.table_row_html(*range(7)),
        site.listed(""),
        site.listed(2**63),
    ]
    responses_df = make_df(spark, schemas.RESPONSES, [site.response_row(1, *rows)])
    assert to_sorted_tuples(
        listing.extract_listed_plazas(responses_df).select("row_pos")
    ) == [(1,)]
    assert to_sorted_tuples(
        listing.get_rejected_rows(responses_df).select(
            "row_pos", "cell_count", "reason"
        )
    ) == [
        (0, 0, "no_cells"),
        (2, 1, "short"),
        (3, 7, "wide"),
        (4, 6, "no_number"),
        (5, 6, "number_too_large"),
    ]


def test_response_body_must_be_single_well_formed_json_object(spark):
    bodies_by_verdict = {
        "empty": [None, ""],
        "ok": [
            '{"d":""}',
            ' {"x":[1,{"d":2}],"d":"\\u003ctr>"}\n',
            '{"d":1,"d":"last"}',
        ],
        "no_grid": [
            "{}",
            '{"d":null}',
            '{"d":7}',
            '{"d":{"d":"x"}}',
            '{"D":"x"}',
            '{"x":{"d":"x"}}',
        ],
        "not_json": [
            *[
                " ",
                "Busy",
                "7",
                "null",
                '"d"',
                '[{"d":"x"}]',
                '{"d":"x"',
                '{"d":"x',
                "{'d':'x'}",
                '{"d":"x",}',
            ],
            *[
                '{"d":"x"} y',
                '{"d":"x"}{}',
                '{"d":"x"},{"d":"y"}',
                '{"d":"x"}]',
                '{"d":"a\nb"}',
                '{"d":"x","n":NaN}',
            ],
        ],
    }
    cases = [
        (body, verdict)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        (site.response_row(n, body=body) for n, (body, _) in enumerate(cases)),
    )
    verdict_by_id = dict(
        listing.validate_responses(responses_df)
        .select("response_id", "verdict")
        .collect()
    )
    assert [(body, verdict_by_id[n]) for n, (body, _) in enumerate(cases)] == cases


def test_stored_listing_round_trips_through_html_grid(spark, sample_dir):
    stored_rows = [
        row
        for row in read_table(sample_dir, "toll_summary")
        if row["toll_plaza_name"] is not None
    ]
    grid_rows = [
        {
            **row,
            "link": f"<a href='p?id={row['toll_plaza_num']}'> {row['toll_plaza_name']}</a>",
        }
        for row in stored_rows
    ]
    response = site.response_row(
        1,
        *(
            site.table_row_html(*(row[name] for name in listing.GRID_COLUMNS))
            for row in grid_rows
        ),
    )
    extracted_df = listing.extract_listed_plazas(
        make_df(spark, schemas.RESPONSES, [response])
    )
    assert_same_rows(
        extracted_df.select(*schemas.LISTING.names),
        make_df(spark, schemas.LISTING, stored_rows),
    )


def test_page_yields_one_cleaned_revenue_row(spark):
    validated_df = pages.validate_pages(
        make_df(spark, schemas.PAGES, [site.page(1, 430)] * 3)
    )
    assert [row.asDict() for row in pages.revenue_rows(validated_df).collect()] == [
        {
            "page_id": 1,
            "crawl_id": 1,
            "fetched_at": at(minutes=1),
            "plaza_num": 430,
            "plaza_name": "Tavo",
            "operation_type": "BOT(Toll",
            "date_of_fee_notification": "01-April-2023",
            "commercial_operation_data": "05-Mar-2012",
            "fee_rule": "2008",
            "capital_cost_cr": "540.97",
            "cumulative_toll_revenue_cr": "234",
            "concessions_period": "05-Mar-2012 to 04-Mar-2032",
            "design_capacity_pcu": "40000",
            "traffic_pcu_day": "12034",
            "target_traffic_pcu_day": "15000",
            "concessionaire": "Velmor Tollways Ltd.",
            "contact_name": "Ral Tovi",
            "contact_phone": "5550001234",
        }
    ]


def test_thousands_separators_are_stripped_only_when_enabled(spark):
    details = site.PLAZA_DETAILS | {
        pages.REVENUE_LABEL: "Rs. 1,234.56",
        pages.TRAFFIC_LABEL: "1,16,250 (2023)",
        "Capital Cost of Project (in Rs. Cr.)": "1,540.97",
        "Fee Rule": "2008,100th amendment",
    }
    validated_df = pages.validate_pages(
        make_df(
            spark, schemas.PAGES, [site.page(1, html=site.page_html(facts=details))]
        )
    )
    numeric_columns = [
        "cumulative_toll_revenue_cr",
        "traffic_pcu_day",
        "capital_cost_cr",
        "fee_rule",
    ]
    assert to_sorted_tuples(
        pages.revenue_rows(validated_df).select(*numeric_columns)
    ) == [("1", "1", "1,540.97", "2008")]
    stripped_df = pages.revenue_rows(validated_df, strip_thousands=True)
    assert to_sorted_tuples(stripped_df.select(*numeric_columns)) == [
        ("1234", "116250", "1540.97", "2008")
    ]


def test_contacts_split_at_first_slash(spark):
    contacts = ["/ 98", "NoSlash 12", " A B/C/1", "NA"]
    html_pages = (
        site.page_html(facts=site.PLAZA_DETAILS | {pages.CONTACT_LABEL: contact})
        for contact in contacts
    )
    raw_pages = (site.page(n, html=markup) for n, markup in enumerate(html_pages))
    revenue_df = pages.revenue_rows(
        pages.validate_pages(make_df(spark, schemas.PAGES, raw_pages))
    )
    assert to_sorted_tuples(
        revenue_df.select("page_id", "contact_name", "contact_phone")
    ) == [
        (0, "", "98"),
        (1, None, "12"),
        (2, "A B", "1"),
        (3, None, None),
    ]


def test_fee_rows_map_columns_by_header_and_preserve_index_gaps(spark):
    fees = [
        ["Single", "Night", "Type", "Single"],
        ["1,035", "9", "Car", "2"],
        ["", "NA"],
        ["90"],
        ["", "7"],
    ]
    validated_df = pages.validate_pages(
        make_df(spark, schemas.PAGES, [site.page(1, html=site.page_html(fees=fees))])
    )
    fees_df = pages.fee_rows(validated_df).select(
        "row_index", "vehicle_type", "single_fee", "local_fee", "plaza_name"
    )
    assert to_sorted_tuples(fees_df) == [
        (0, "Car", "1,035", None, "Tavo"),
        (2, None, "90", None, "Tavo"),
        (3, None, None, None, "Tavo"),
    ]


def test_invalid_pages_are_rejected_with_reason_without_blocking_valid_pages(spark):
    details_without_rule = {
        label: value
        for label, value in site.PLAZA_DETAILS.items()
        if label != "Fee Rule"
    }
    raw_pages = [
        site.page(1, "7b", html=None),
        site.page(2, html="<!--" + site.page_html()),
        site.page(3, html=site.page_html(fees=[["Type"], ["NA"]], facts={})),
        site.page(4, html=site.page_html("Tavo", facts=details_without_rule)),
        site.page(5, html=site.page_html("Tavo")),
        site.page(6, html=site.page_html("(BOT)")),
        site.page(
            7,
            html=site.page_html(facts=site.PLAZA_DETAILS | {"Fee Rule": ""}),
            http_status=500,
        ),
    ]
    validated_df = pages.validate_pages(make_df(spark, schemas.PAGES, raw_pages))
    reasons = [
        "no_id",
        "no_heading",
        "no_fee_table",
        "missing_label",
        "no_type",
        "no_name",
    ]
    assert to_sorted_tuples(
        pages.rejected_pages(validated_df).select("page_id", "reason")
    ) == list(enumerate(reasons, start=1))
    assert to_sorted_tuples(pages.revenue_rows(validated_df).select("page_id")) == [
        (7,)
    ]
    assert to_sorted_tuples(
        pages.fee_rows(validated_df).select("page_id").distinct()
    ) == [(7,)]


def test_extracts_first_heading_after_div_and_paragraph_tags(spark):
    markup = (
        '<div class="PA150"><p><lable>Notice</lable></p></div><!-- <div class="PA15"><p><lable>Old</lable> -->'
        "<DIV CLASS='x PA15'><lable>Early</lable><pre></pre><P id=1><LABLE> <b>A</b> &amp; B (BOT)</LABLE>"
    )
    headings_df = pages.identify_pages(
        make_df(spark, schemas.PAGES, [site.page(1, html=markup)])
    )
    assert to_sorted_tuples(headings_df) == [(1, 7, " A & B (BOT)", "BOT", "A & B")]


def test_finds_tables_at_end_of_very_large_page(spark):
    markup = (
        f'<input value="{"x" * 2_000_000}">'
        + "<li>menu</li>" * 50_000
        + site.page_html()
    )
    validated_df = pages.validate_pages(
        make_df(spark, schemas.PAGES, [site.page(1, html=markup)])
    )
    assert pages.fee_rows(validated_df).count() == 2


def test_full_amounts_flag_values_truncated_at_comma_on_load(spark):
    details = {
        pages.REVENUE_LABEL: "Rs. 1,234.56 (As on 30-Mar-2023)",
        pages.TRAFFIC_LABEL: "(5)",
    }
    pages_df = make_df(
        spark, schemas.PAGES, [site.page(1, html=site.page_html(facts=details))]
    )
    assert to_sorted_tuples(page_contents.extract_full_amounts(pages_df)) == [
        (1, "revenue", 1234.56, True, "30-Mar-2023"),
        (1, "traffic", None, False, None),
    ]


def test_content_changes_ignore_markup(spark):
    versions = [
        site.page_html(),
        site.page_html().replace("<td>", "<TD class=v> <b>"),
        site.page_html(fees=site.FEE_ROWS[:2]),
        site.page_html("Tavo (OMT)", fees=site.FEE_ROWS[:2]),
    ]
    pages_df = make_df(
        spark,
        schemas.PAGES,
        (site.page(n, html=markup) for n, markup in enumerate(versions)),
    )
    assert to_sorted_tuples(
        page_contents.detect_content_changes(pages_df).drop("plaza_num")
    ) == [
        (0, None, None, "first"),
        (1, 0, 0, "same"),
        (2, 1, 5, "changed"),
        (3, 2, 0, "changed"),
    ]
