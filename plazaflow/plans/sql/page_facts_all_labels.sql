SELECT page_id, cells[1] AS fact_label, plaza_num, min(row_pos) AS row_pos,
    first(cells[2] ORDER BY row_pos) AS fact_value, count(*)::INT AS occurrences
FROM {{page_rows}} JOIN {{page_headings}} USING (page_id)
WHERE table_pos = 1 AND cells[1] IS NOT NULL
GROUP BY ALL
