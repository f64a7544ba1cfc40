SELECT page_id, first(plaza_num ORDER BY row_index IS NOT NULL, plaza_num) AS plaza_num,
    count(*) - count(row_index) AS revenue_rows, count(row_index) AS fee_rows,
    count(DISTINCT row_index) AS distinct_fee_rows,
    CASE
        WHEN revenue_rows = 0 THEN 'no_revenue'
        WHEN fee_rows = 0 THEN 'no_fees'
        WHEN revenue_rows > 1 OR fee_rows > distinct_fee_rows THEN 'doubled'
    END AS problem
FROM (FROM toll_revenue UNION ALL BY NAME FROM toll_fees)
GROUP BY page_id
HAVING problem IS NOT NULL
