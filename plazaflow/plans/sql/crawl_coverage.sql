SELECT listed.crawl_id, state_name,
    count(DISTINCT toll_plaza_num) AS listed,
    count(DISTINCT plaza_num) AS fetched,
    count(DISTINCT plaza_num) FILTER (reason IS NULL) AS accepted,
    count(DISTINCT plaza_num) FILTER (reason IS NULL AND plaza_name = toll_plaza_name) AS "matched",
    "matched" / count(DISTINCT toll_plaza_num) AS coverage
FROM {{listing_job}} AS listed
LEFT JOIN {{judged_pages}} AS page ON page.crawl_id = listed.crawl_id AND plaza_num = toll_plaza_num
GROUP BY listed.crawl_id, state_name
