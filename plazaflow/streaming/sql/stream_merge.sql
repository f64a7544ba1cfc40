WITH pairs AS (
    SELECT * FROM toll_summary
    JOIN (SELECT DISTINCT * FROM toll_revenue) ON toll_plaza_num = plaza_num AND toll_plaza_name = plaza_name
)
SELECT * FROM {{merged_pairs}}
