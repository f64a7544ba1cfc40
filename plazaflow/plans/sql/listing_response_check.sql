SELECT response_id, crawl_id, verdict, length(grid)::INT AS grid_chars,
    len(regexp_extract_all(grid, '(?s)<tr>.*?</tr>'))::INT AS grid_rows
FROM {{opened_responses}}
