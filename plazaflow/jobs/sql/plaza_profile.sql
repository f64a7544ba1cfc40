WITH entries AS (
    SELECT toll_plaza_num, min(toll_plaza_name) AS toll_plaza_name,
        string_agg(DISTINCT state_name, '|' ORDER BY state_name) AS state_names
    FROM toll_summary
    GROUP BY ALL
), schedules AS (
    SELECT plaza_num, fetched_at AS fees_at, count(*) AS fee_rows,
        first(single_fee ORDER BY row_index) FILTER (vehicle_type = 'Car') AS car_fee
    FROM {{fee_schedule_upsert}}
    GROUP BY ALL
)
SELECT entries.*, fetched_at AS facts_at, operation_type, concessionaire, contact_name, contact_phone, fees_at,
    coalesce(fee_rows, 0) AS fee_rows, car_fee
FROM entries
LEFT JOIN {{revenue_upsert}} AS facts ON facts.plaza_num = toll_plaza_num
LEFT JOIN schedules ON schedules.plaza_num = toll_plaza_num
