-- Each plaza's latest single-trip fee for every vehicle type.
SELECT plaza_num, vehicle_type, first(fee ORDER BY fetched_at DESC, page_id DESC, row_index) AS fee
FROM {{single_fees}}
GROUP BY ALL
