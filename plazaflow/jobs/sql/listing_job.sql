SELECT response_id, row_pos, crawl_id, cells[1] AS sr_no, cells[2] AS state_name, cells[3] AS nh_no,
    cells[5] AS toll_plaza_location, cells[6] AS section_stretch, toll_plaza_num,
    regexp_extract_all(cells[4], '> (.*?)<', 1)[1] AS toll_plaza_name
FROM {{grid_rows}}
WHERE len(cells) = 6 AND toll_plaza_num IS NOT NULL
