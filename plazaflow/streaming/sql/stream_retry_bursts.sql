WITH compared AS (
    SELECT *,
        fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) + INTERVAL 300 SECOND AS after_gap
    FROM (SELECT DISTINCT page_id, url, fetched_at, http_status FROM plaza_pages)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY fetched_at) AS burst FROM compared
)
SELECT url, min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS fetches,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
FROM numbered
GROUP BY url, burst
HAVING count(*) > 1
