WITH shown AS (
    SELECT DISTINCT crawl_id, page_id, if(table_pos = 0, 'header', 'label') AS kind, cell_text AS label_text
    FROM {{page_table_cells}} JOIN plaza_pages USING (page_id)
    WHERE cell_text IS NOT NULL AND (table_pos = 0 AND row_pos = 0 OR table_pos = 1 AND cell_pos = 0)
), kinds AS (
    SELECT crawl_id, kind, count(DISTINCT page_id) AS kind_pages FROM shown GROUP BY ALL
), firsts AS (
    SELECT kind, label_text, min(crawl_id) AS first_crawl_id FROM shown GROUP BY ALL
)
SELECT crawl_id, kind, label_text, pages, pages / kind_pages AS page_share, first_crawl_id,
    first_crawl_id = crawl_id AND crawl_id > (SELECT min(crawl_id) FROM plaza_pages) AS is_new
FROM (SELECT crawl_id, kind, label_text, count(*) AS pages FROM shown GROUP BY ALL)
JOIN kinds USING (crawl_id, kind)
JOIN firsts USING (kind, label_text)
