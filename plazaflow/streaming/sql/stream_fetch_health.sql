SELECT crawl_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND coalesce(html, '') = '') AS empty_pages,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_pages,
    (timeouts + http_errors + empty_pages) / fetches AS failure_rate
FROM (SELECT DISTINCT * FROM plaza_pages)
GROUP BY crawl_id, hour_start
