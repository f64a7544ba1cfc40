SELECT toll_plaza_num, min(fetched_at) AS first_seen_at,
    first(crawl_id ORDER BY fetched_at, response_id, row_pos) AS first_crawl_id, max(fetched_at) AS last_seen_at,
    last(toll_plaza_name ORDER BY fetched_at, response_id, row_pos) AS toll_plaza_name,
    last(state_name ORDER BY fetched_at, response_id, row_pos) AS state_name
FROM {{listing_job}} JOIN (SELECT DISTINCT response_id, fetched_at FROM listing_responses) USING (response_id)
GROUP BY toll_plaza_num
