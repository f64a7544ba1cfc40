WITH kinds AS (
    SELECT page_id, row_index, unnest(['single', 'return', 'monthly', 'local']) AS fee_kind, plaza_num, vehicle_type,
        unnest([single_fee, return_fee, monthly_fee, local_fee]) AS fee_text
    FROM (SELECT DISTINCT * FROM toll_fees)
), rates AS (
    SELECT *, CASE WHEN regexp_full_match(replace(fee_text, ',', ''), '[0-9]{1,9}(\.[0-9]{1,2})?')
        THEN replace(fee_text, ',', '')::DECIMAL(11, 2) END AS amount
    FROM kinds
    WHERE fee_text IS NOT NULL
)
SELECT *, amount::DOUBLE / nullif(max(amount) FILTER (fee_kind = 'single') OVER (PARTITION BY page_id, row_index), 0)
    AS single_trips
FROM rates
