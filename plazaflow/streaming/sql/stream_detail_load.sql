SELECT page_id, crawl_id, coalesce(reason, 'loaded') AS outcome, if(reason IS NULL, plaza_num, NULL) AS plaza_num,
    if(reason IS NULL, plaza_name, NULL) AS plaza_name, (reason IS NULL)::BIGINT AS revenue_rows,
    coalesce(fees, 0) AS fee_rows
FROM {{judged_pages}}
LEFT JOIN (SELECT page_id, count(*) AS fees FROM {{detail_fee_job}} GROUP BY ALL) USING (page_id)
