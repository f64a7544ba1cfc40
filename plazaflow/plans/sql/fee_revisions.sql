WITH observations AS (
    SELECT * FROM {{single_fees}}
    QUALIFY row_number() OVER (PARTITION BY plaza_num, vehicle_type, page_id ORDER BY row_index) = 1
)
SELECT plaza_num, vehicle_type, page_id, fetched_at AS seen_at, lag(fetched_at) OVER pages AS previous_seen_at,
    lag(fee) OVER pages AS old_fee, fee AS new_fee, new_fee::DOUBLE / nullif(old_fee, 0) AS change_ratio
FROM observations
WINDOW pages AS (PARTITION BY plaza_num, vehicle_type ORDER BY fetched_at, page_id)
QUALIFY new_fee <> old_fee
