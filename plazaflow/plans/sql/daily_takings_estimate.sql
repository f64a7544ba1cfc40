WITH known AS (
    SELECT plaza_num, fetched_at, page_id AS fee_page_id, fee AS car_fee FROM {{single_fees}}
    WHERE vehicle_type = 'Car'
    QUALIFY row_number() OVER (PARTITION BY plaza_num, fetched_at ORDER BY page_id DESC, row_index) = 1
)
SELECT page_id, reading.plaza_num, reading.fetched_at,
    CASE WHEN regexp_full_match(traffic_pcu_day, '[0-9]{1,9}') THEN traffic_pcu_day::BIGINT END AS traffic,
    fee_page_id, car_fee, (traffic::DECIMAL(20, 0) * car_fee)::DECIMAL(21, 2) AS daily_takings
FROM (SELECT DISTINCT * FROM toll_revenue) AS reading
ASOF LEFT JOIN known ON reading.plaza_num = known.plaza_num AND reading.fetched_at >= known.fetched_at
