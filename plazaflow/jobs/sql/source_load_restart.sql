SELECT crawl_id, sum(fee_rows)::BIGINT AS fee_rows, count(*) FILTER (fee_rows > 0) AS fee_pages,
    sum(revenue_rows)::BIGINT AS revenue_rows, count(*) FILTER (outcome <> 'loaded') AS quarantined_pages
FROM {{stream_detail_load}}
GROUP BY ALL
