WITH counting AS (
    SELECT crawl_id FROM crawl_runs SEMI JOIN toll_revenue USING (crawl_id) WHERE finished_at IS NOT NULL
), loads AS (
    SELECT toll_plaza_num, max(crawl_id) AS last_crawl_id, max(fetched_at) AS last_fetched_at
    FROM toll_summary LEFT JOIN toll_revenue ON plaza_num = toll_plaza_num
    GROUP BY ALL
), missed AS (
    SELECT *, (SELECT count(*) FROM counting WHERE coalesce(crawl_id > last_crawl_id, true)) AS missed_crawls
    FROM loads
)
SELECT *, row_number() OVER (ORDER BY missed_crawls DESC, toll_plaza_num) AS queue_pos
FROM missed
WHERE missed_crawls > 0
