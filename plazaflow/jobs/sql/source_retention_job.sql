WITH stored AS (
    SELECT *, rank() OVER (PARTITION BY is_fee, plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_newest
    FROM (
        SELECT false AS is_fee, page_id, crawl_id, fetched_at, plaza_num FROM toll_revenue
        UNION ALL SELECT true, page_id, crawl_id, fetched_at, plaza_num FROM toll_fees
    )
), horizon AS (
    SELECT crawl_id FROM crawl_runs WHERE finished_at IS NOT NULL AND crawl_id IN (SELECT crawl_id FROM toll_revenue)
    ORDER BY crawl_id DESC LIMIT 1 OFFSET 2
), pages AS (
    SELECT page_id, count(*) FILTER (NOT is_fee) AS revenue_rows, count(*) FILTER (is_fee) AS fee_rows,
        CASE
            WHEN coalesce(max(crawl_id) >= (FROM horizon), true) THEN 'recent'
            WHEN bool_or(is_newest) THEN 'newest'
            ELSE 'archived'
        END AS outcome
    FROM stored GROUP BY page_id
)
SELECT page_id, outcome,
    if(outcome = 'archived', 0, revenue_rows) AS live_revenue_rows, if(outcome = 'archived', 0, fee_rows) AS live_fee_rows,
    revenue_rows - live_revenue_rows AS archived_revenue_rows, fee_rows - live_fee_rows AS archived_fee_rows
FROM pages
