WITH used AS (
    SELECT *, try_cast(replace(capital_cost_cr, ',', '') AS DECIMAL(11, 2)) AS cost_cr,
        try_cast(cumulative_toll_revenue_cr AS BIGINT) AS revenue_cr
    FROM toll_revenue
    WHERE regexp_full_match(replace(capital_cost_cr, ',', ''), '[0-9]{1,9}(\.[0-9]{1,2})?') AND cost_cr > 0
        AND regexp_full_match(cumulative_toll_revenue_cr, '[0-9]{1,9}')
)
SELECT plaza_num, operation_type, cost_cr, revenue_cr, revenue_cr / cost_cr::DOUBLE AS recovery_ratio,
    min(fetched_at) FILTER (revenue_cr >= cost_cr) OVER (PARTITION BY plaza_num) AS first_recovered_at
FROM used
QUALIFY row_number() OVER (PARTITION BY plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
