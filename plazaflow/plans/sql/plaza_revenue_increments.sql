SELECT plaza_num, crawl_id, lag(crawl_id) OVER crawls AS previous_crawl_id, revenue_cr,
    revenue_cr - lag(revenue_cr) OVER crawls AS increment_cr, increment_cr < 0 AS has_fallen,
    date_diff('microsecond', lag(fetched_at) OVER crawls, fetched_at) / 86400e6 AS elapsed_days,
    CASE WHEN NOT has_fallen AND elapsed_days > 0 THEN increment_cr / elapsed_days END AS revenue_per_day
FROM {{revenue_readings}}
WINDOW crawls AS (PARTITION BY plaza_num ORDER BY crawl_id)
QUALIFY previous_crawl_id IS NOT NULL
