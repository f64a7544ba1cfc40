SELECT response_id, row_pos, len(cells)::INT AS cell_count,
    CASE
        WHEN len(cells) = 0 THEN 'no_cells'
        WHEN len(cells) < 6 THEN 'short'
        WHEN len(cells) > 6 THEN 'wide'
        WHEN digits IS NULL THEN 'no_number'
        ELSE 'number_too_large'
    END AS reason,
    row_text
FROM {{grid_rows}}
WHERE len(cells) <> 6 OR toll_plaza_num IS NULL
