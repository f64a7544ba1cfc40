SELECT DISTINCT page_id, row_index, toll_fees.plaza_num, fetched_at, vehicle_type, single_fee,
    date_of_fee_notification, fee_rule, concessionaire
FROM toll_fees JOIN toll_revenue USING (page_id, fetched_at)
