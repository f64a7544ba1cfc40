WITH listed AS MATERIALIZED (
    SELECT crawl_id, toll_plaza_num AS plaza_num FROM {{listing_job}}
), stored (plaza_num, crawl_id, source) AS (
    SELECT plaza_num, crawl_id, 'listing' FROM listed WHERE crawl_id = (SELECT max(crawl_id) FROM listed)
    UNION ALL SELECT toll_plaza_num, NULL, 'listing' FROM toll_summary WHERE NOT EXISTS (FROM listed)
    UNION ALL SELECT plaza_num, crawl_id, 'revenue' FROM toll_revenue
    UNION ALL SELECT plaza_num, crawl_id, 'fees' FROM toll_fees
    UNION ALL SELECT plaza_num, crawl_id, 'revenue' FROM {{detail_revenue_job}}
        SEMI JOIN listed USING (crawl_id, plaza_num)
    UNION ALL SELECT plaza_num, crawl_id, 'fees' FROM {{detail_fee_job}} SEMI JOIN listed USING (crawl_id, plaza_num)
)
SELECT plaza_num, count(*) FILTER (source = 'listing') AS listing_rows,
    count(*) FILTER (source = 'revenue') AS revenue_rows, count(*) FILTER (source = 'fees') AS fee_rows,
    max(crawl_id) FILTER (source = 'revenue') AS last_crawl_id
FROM stored
GROUP BY ALL
