SELECT DISTINCT * FROM toll_fees
QUALIFY rank() OVER (PARTITION BY plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
