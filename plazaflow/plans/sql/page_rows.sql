-- Every table row that has cells, with the list of their texts.
SELECT page_id, table_pos, row_pos, list(cell_text ORDER BY cell_pos) AS cells, count(cell_text) > 0 AS has_text
FROM {{page_table_cells}}
GROUP BY ALL
