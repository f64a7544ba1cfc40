WITH accepted AS MATERIALIZED (
    SELECT * FROM {{judged_pages}} WHERE reason IS NULL
), fee_table AS MATERIALIZED (
    SELECT * FROM {{page_rows}} JOIN accepted USING (page_id) WHERE table_pos = 0
), labels AS (
    SELECT unnest(map_keys(facts)) AS column_label FROM accepted
    EXCEPT SELECT unnest([
        'Date of fee notification', 'Commercial Operation Data', 'Fee Rule', 'Capital Cost of Project (in Rs. Cr.)',
        'Cumulative Toll Revenue (in Rs. Cr.)', 'Concessions Period', 'Design Capacity (PCU)', 'Traffic (PCU/day)',
        'Target Traffic (PCU/day)', 'Name of Concessionaire / OMT Contractor', 'Name / Contact Details of Incharge'
    ])
), headers AS (
    SELECT unnest(cells) AS column_label FROM fee_table WHERE row_pos = 0
    EXCEPT SELECT unnest(['Type', 'Single', 'Return', 'Monthly Pass', 'Local', NULL])
), facts AS (
    SELECT page_id, NULL::BIGINT AS row_index, column_label, facts[column_label] AS column_value, plaza_num, plaza_name
    FROM accepted, labels
)
SELECT 'revenue' AS table_name, * EXCLUDE (plaza_name), 1::BIGINT AS stored_rows FROM facts
UNION ALL
SELECT 'merged', facts.* EXCLUDE (plaza_name), count(*)
FROM facts JOIN toll_summary ON toll_plaza_num = plaza_num AND toll_plaza_name = plaza_name
GROUP BY ALL
UNION ALL
SELECT 'fees', page_id, row_pos - 1, column_label, cells[list_position(header, column_label)], plaza_num, 1
FROM fee_table LEFT JOIN (SELECT page_id, cells AS header FROM fee_table WHERE row_pos = 0) USING (page_id), headers
WHERE row_pos > 0 AND has_text
