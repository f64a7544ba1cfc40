WITH cells AS MATERIALIZED {{page_table_cells}},
chain AS MATERIALIZED (
    SELECT page_id, plaza_num, lag(page_id) OVER fetches AS previous_page_id,
        heading IS DISTINCT FROM lag(heading) OVER fetches AS heading_differs
    FROM {{page_headings}} JOIN (SELECT DISTINCT page_id, fetched_at FROM plaza_pages) USING (page_id)
    WHERE plaza_num IS NOT NULL AND page_id IN (SELECT page_id FROM cells)
    WINDOW fetches AS (PARTITION BY plaza_num ORDER BY fetched_at, page_id)
), earlier AS (
    SELECT chain.page_id, table_pos, row_pos, cell_pos, cell_text AS earlier_text
    FROM chain JOIN cells ON cells.page_id = chain.previous_page_id
), differences AS (
    SELECT page_id, count(*) FILTER (cell_text IS DISTINCT FROM earlier_text) AS differing
    FROM cells FULL JOIN earlier USING (page_id, table_pos, row_pos, cell_pos)
    GROUP BY ALL
)
SELECT page_id, plaza_num, previous_page_id, if(previous_page_id IS NULL, NULL, differing)::INT AS changed_cells,
    CASE WHEN previous_page_id IS NULL THEN 'first' WHEN differing > 0 OR heading_differs THEN 'changed' ELSE 'same' END
        AS change_kind
FROM chain JOIN differences USING (page_id)
