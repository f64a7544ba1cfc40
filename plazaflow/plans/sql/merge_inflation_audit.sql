SELECT state_name, count(*) AS merged_rows, count(DISTINCT page_id) AS pages, count(DISTINCT plaza_num) AS plazas,
    merged_rows / plazas AS inflation, first(plaza_num ORDER BY plaza_rows DESC, plaza_num) AS worst_plaza_num,
    max(plaza_rows) AS worst_rows
FROM (SELECT *, count(*) OVER (PARTITION BY state_name, plaza_num) AS plaza_rows FROM {{merge_job}})
GROUP BY state_name
