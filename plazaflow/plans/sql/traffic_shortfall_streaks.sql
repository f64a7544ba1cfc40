WITH readings AS (
    SELECT plaza_num, crawl_id, traffic_pcu_day::BIGINT AS traffic, target_traffic_pcu_day::BIGINT AS target
    FROM toll_revenue
    WHERE regexp_full_match(traffic_pcu_day, '[0-9]{1,9}') AND regexp_full_match(target_traffic_pcu_day, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY plaza_num, crawl_id ORDER BY fetched_at DESC, page_id DESC) = 1
), runs AS (
    SELECT *, max(crawl_id) OVER (PARTITION BY plaza_num) AS final_crawl_id,
        row_number() OVER (PARTITION BY plaza_num ORDER BY crawl_id)
            - row_number() OVER (PARTITION BY plaza_num, traffic < target ORDER BY crawl_id) AS run
    FROM readings
)
SELECT plaza_num, min(crawl_id) AS first_crawl_id, max(crawl_id) AS last_crawl_id, count(*) AS readings,
    max(target - traffic) AS worst_shortfall, sum(traffic) / sum(target) AS attainment,
    bool_or(crawl_id = final_crawl_id) AS is_ongoing
FROM runs
WHERE traffic < target
GROUP BY plaza_num, run
HAVING count(*) >= 3
