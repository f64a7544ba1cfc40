WITH sides (side, plaza_num, plaza_name, lost_rows) AS (
    SELECT 'listing', toll_plaza_num, toll_plaza_name, count(*) FROM toll_summary GROUP BY ALL
    UNION ALL SELECT 'revenue', plaza_num, plaza_name, count(*) FROM toll_revenue GROUP BY ALL
)
SELECT side, plaza_num, plaza_name,
    CASE
        WHEN plaza_name IS NULL THEN 'null_name'
        WHEN EXISTS (FROM sides WHERE side <> own.side AND plaza_num = own.plaza_num) THEN 'name_differs'
        WHEN EXISTS (FROM sides WHERE side <> own.side AND plaza_name = own.plaza_name) THEN 'number_differs'
        ELSE 'absent'
    END AS reason,
    lost_rows
FROM sides AS own
WHERE NOT EXISTS (FROM sides WHERE side <> own.side AND plaza_num = own.plaza_num AND plaza_name = own.plaza_name)
