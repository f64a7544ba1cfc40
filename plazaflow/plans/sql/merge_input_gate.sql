WITH inputs AS (
    SELECT crawl_id, EXISTS (FROM toll_summary) AS has_listing,
        crawl_id IN (SELECT crawl_id FROM toll_revenue) AS has_revenue,
        crawl_id IN (SELECT crawl_id FROM toll_fees) AS has_fees
    FROM crawl_runs
)
SELECT *, has_listing OR has_revenue OR has_fees AS go_any, has_listing AND has_revenue AND has_fees AS go_all
FROM inputs
