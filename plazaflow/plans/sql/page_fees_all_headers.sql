WITH cells AS MATERIALIZED (SELECT * FROM {{page_table_cells}} WHERE table_pos = 0)
SELECT fee.page_id, (fee.row_pos - 1)::BIGINT AS row_index, fee.cell_pos, plaza_num,
    vehicle.cell_text AS vehicle_type, header.cell_text AS fee_header, fee.cell_text AS fee_text
FROM cells AS fee
JOIN {{page_headings}} USING (page_id)
JOIN cells AS vehicle ON vehicle.page_id = fee.page_id AND vehicle.row_pos = fee.row_pos AND vehicle.cell_pos = 0
LEFT JOIN cells AS header ON header.page_id = fee.page_id AND header.row_pos = 0 AND header.cell_pos = fee.cell_pos
WHERE fee.row_pos > 0 AND fee.cell_pos > 0 AND fee.cell_text IS NOT NULL
