WITH latest AS (
    SELECT *, CASE WHEN traffic > 0 AND design_capacity > 0 THEN traffic / design_capacity END AS used
    FROM toll_merged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY crawl_id, state_name, plaza_num
        ORDER BY fetched_at DESC, page_id DESC, traffic DESC, design_capacity DESC
    )
)
SELECT crawl_id, state_name, count(*) AS plazas, count(*) - count(used) AS unknown_plazas,
    count(*) FILTER (used > 1) AS overloaded_plazas,
    sum(traffic) FILTER (used > 0) / sum(design_capacity) FILTER (used > 0) AS overall_use, median(used) AS median_use
FROM latest
GROUP BY ALL
