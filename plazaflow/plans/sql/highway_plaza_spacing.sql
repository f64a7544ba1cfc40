WITH marks AS (
    SELECT regexp_extract_all(nh_no, '[0-9]+[A-Z]?')[1] AS highway, toll_plaza_num,
        min(replace(
            regexp_extract_all(toll_plaza_location, '[kK][mM]\.? *([0-9]{1,5}([.+][0-9]{1,3})?)', 1)[1], '+', '.'
        )::DECIMAL(8, 3)) AS km
    FROM toll_summary
    GROUP BY ALL
)
SELECT *, lag(toll_plaza_num) OVER along AS previous_plaza_num, (km - lag(km) OVER along)::DECIMAL(8, 3) AS gap_km
FROM marks
WHERE highway IS NOT NULL AND km IS NOT NULL
WINDOW along AS (PARTITION BY highway ORDER BY km, toll_plaza_num)
