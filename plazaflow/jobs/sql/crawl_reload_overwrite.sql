WITH stored AS (
    SELECT * FROM toll_revenue
    QUALIFY crawl_id < max(crawl_id) OVER ()
        OR row_number() OVER (PARTITION BY crawl_id, plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT crawl_id, plaza_num, count(*) AS stored_rows, count(DISTINCT page_id) AS pages,
    min(fetched_at) AS first_fetched_at, last(page_id ORDER BY fetched_at, page_id) AS last_page_id
FROM stored
GROUP BY ALL
