WITH landed AS MATERIALIZED (
    SELECT * FROM {{listing_job}} QUALIFY crawl_id = max(crawl_id) OVER ()
), sides AS (
    SELECT *, 'old' AS side FROM toll_summary
    UNION ALL BY NAME SELECT *, 'new' AS side FROM landed
    UNION ALL BY NAME SELECT *, 'new' AS side FROM toll_summary WHERE NOT EXISTS (FROM landed)
), described AS (
    SELECT toll_plaza_num, side, min(toll_plaza_name) AS name,
        list_sort(list(DISTINCT [toll_plaza_name, state_name, nh_no, toll_plaza_location, section_stretch])) AS texts
    FROM sides
    GROUP BY ALL
)
SELECT toll_plaza_num,
    CASE
        WHEN was.side IS NULL THEN 'added'
        WHEN now.side IS NULL THEN 'removed'
        WHEN was.texts IS DISTINCT FROM now.texts THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind,
    was.name AS old_name, now.name AS new_name
FROM (FROM described WHERE side = 'old') AS was
FULL JOIN (FROM described WHERE side = 'new') AS now USING (toll_plaza_num)
