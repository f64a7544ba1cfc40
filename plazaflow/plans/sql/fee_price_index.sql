WITH prices AS (
    SELECT vehicle_type, crawl_id, plaza_num, first(fee ORDER BY fetched_at DESC, page_id DESC, row_index) AS fee,
        dense_rank() OVER (PARTITION BY vehicle_type ORDER BY crawl_id) AS step
    FROM {{single_fees}}
    WHERE fee > 0
    GROUP BY vehicle_type, crawl_id, plaza_num
), links AS (
    SELECT now.vehicle_type, now.crawl_id, count(was.fee) AS matched_plazas,
        coalesce(geomean(now.fee::DOUBLE / was.fee), 1) AS link_ratio
    FROM prices AS now
    LEFT JOIN prices AS was
        ON was.vehicle_type = now.vehicle_type AND was.plaza_num = now.plaza_num AND was.step = now.step - 1
    GROUP BY now.vehicle_type, now.crawl_id
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY vehicle_type ORDER BY crawl_id) AS price_index FROM links
