WITH readings AS (
    SELECT *, try_cast(cumulative_toll_revenue_cr AS BIGINT) AS revenue_cr
    FROM toll_revenue
    WHERE regexp_full_match(cumulative_toll_revenue_cr, '[0-9]{1,9}')
)
SELECT plaza_num, last(page_id ORDER BY fetched_at, page_id) AS page_id, max(fetched_at) AS latest_at,
    last(revenue_cr ORDER BY fetched_at, page_id) AS latest_cr,
    first(fetched_at ORDER BY revenue_cr DESC, fetched_at) AS peak_at, max(revenue_cr) AS peak_cr,
    peak_cr - latest_cr AS drop_cr
FROM readings
GROUP BY plaza_num
HAVING drop_cr > 0
