SELECT *, min(fetched_at) OVER (PARTITION BY plaza_num) AS first_fetched_at
FROM toll_revenue
QUALIFY row_number() OVER (PARTITION BY plaza_num ORDER BY fetched_at DESC, page_id DESC) = 1
