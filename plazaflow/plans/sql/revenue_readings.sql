-- Each plaza's last readable cumulative revenue of every crawl.
SELECT plaza_num, crawl_id, fetched_at, cumulative_toll_revenue_cr::BIGINT AS revenue_cr
FROM toll_revenue
WHERE regexp_full_match(cumulative_toll_revenue_cr, '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY plaza_num, crawl_id ORDER BY fetched_at DESC, page_id DESC) = 1
