"""Declared schemas of the raw and processed tables. All timestamps are in UTC."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FETCH_FIELDS = {"page_id": LONG, "crawl_id": LONG, "fetched_at": TIME}

CRAWL_RUNS = build_schema(crawl_id=LONG, started_at=TIME, finished_at=TIME)

RESPONSES = build_schema(response_id=LONG, crawl_id=LONG, fetched_at=TIME, body=TEXT)

PAGES = build_schema(
    **_FETCH_FIELDS, landed_at=TIME, url=TEXT, http_status=INT, html=TEXT
)

LISTING = build_schema(
    toll_plaza_num=LONG,
    toll_plaza_name=TEXT,
    sr_no=TEXT,
    state_name=TEXT,
    nh_no=TEXT,
    toll_plaza_location=TEXT,
    section_stretch=TEXT,
)

LISTED = build_schema(
    response_id=LONG,
    row_pos=INT,
    crawl_id=LONG,
    sr_no=TEXT,
    state_name=TEXT,
    nh_no=TEXT,
    toll_plaza_location=TEXT,
    section_stretch=TEXT,
    toll_plaza_num=LONG,
    toll_plaza_name=TEXT,
)

LISTING_CHANGES = build_schema(
    toll_plaza_num=LONG, change_kind=TEXT, old_name=TEXT, new_name=TEXT
)

REVENUE = build_schema(
    **_FETCH_FIELDS,
    plaza_num=LONG,
    plaza_name=TEXT,
    operation_type=TEXT,
    date_of_fee_notification=TEXT,
    commercial_operation_data=TEXT,
    fee_rule=TEXT,
    capital_cost_cr=TEXT,
    cumulative_toll_revenue_cr=TEXT,
    concessions_period=TEXT,
    design_capacity_pcu=TEXT,
    traffic_pcu_day=TEXT,
    target_traffic_pcu_day=TEXT,
    concessionaire=TEXT,
    contact_name=TEXT,
    contact_phone=TEXT,
)

CURRENT_FACTS = StructType([*REVENUE, StructField("first_fetched_at", TIME)])

FEES = build_schema(
    **_FETCH_FIELDS,
    plaza_num=LONG,
    plaza_name=TEXT,
    row_index=LONG,
    vehicle_type=TEXT,
    single_fee=TEXT,
    return_fee=TEXT,
    monthly_fee=TEXT,
    local_fee=TEXT,
)

QUARANTINE = build_schema(page_id=LONG, crawl_id=LONG, url=TEXT, reason=TEXT)

MERGED = build_schema(
    **_FETCH_FIELDS,
    toll_plaza_num=LONG,
    plaza_num=LONG,
    toll_plaza_name=TEXT,
    state_name=TEXT,
    nh_no=TEXT,
    toll_plaza_location=TEXT,
    operation_type=TEXT,
    fee_notification_date=TEXT,
    commercial_operation_date=TEXT,
    fee_rule=TEXT,
    name_of_operator=TEXT,
    contact_name=TEXT,
    contact_phone=TEXT,
    capital_cost=INT,
    cumulative_toll_revenue=INT,
    design_capacity=INT,
    traffic=INT,
    target_traffic=INT,
)

STATE_TOTALS = build_schema(
    state_name=TEXT,
    tot_capital_cost=LONG,
    tot_revenue=LONG,
    tot_design_capacity=LONG,
    tot_traffic=LONG,
    tot_target_traffic=LONG,
    no_of_tolls=LONG,
)
