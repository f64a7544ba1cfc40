WITH fee_table AS MATERIALIZED (SELECT * FROM {{page_rows}} WHERE table_pos = 0)
SELECT page_id, crawl_id, fetched_at, plaza_num, plaza_name, (row_pos - 1)::BIGINT AS row_index,
    cells[list_position(header, 'Type')] AS vehicle_type,
    cells[list_position(header, 'Single')] AS single_fee,
    cells[list_position(header, 'Return')] AS return_fee,
    cells[list_position(header, 'Monthly Pass')] AS monthly_fee,
    cells[list_position(header, 'Local')] AS local_fee
FROM {{judged_pages}}
JOIN fee_table USING (page_id)
LEFT JOIN (SELECT page_id, cells AS header FROM fee_table WHERE row_pos = 0) USING (page_id)
WHERE reason IS NULL AND row_pos > 0 AND has_text
