WITH newest AS (
    SELECT * FROM toll_revenue
    WHERE crawl_id = (
        SELECT max(crawl_id) FROM toll_revenue JOIN crawl_runs USING (crawl_id) WHERE finished_at IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
), pairs AS (
    SELECT * FROM toll_summary JOIN newest ON toll_plaza_num = plaza_num AND toll_plaza_name = plaza_name
)
SELECT DISTINCT * FROM {{merged_pairs}}
