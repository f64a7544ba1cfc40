-- The distinct merged rows of each plaza's newest page.
SELECT DISTINCT * FROM toll_merged
QUALIFY rank() OVER (PARTITION BY plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
