SELECT state_name, vehicle_type, count(*) AS plazas, min(fee) AS min_fee, max(fee) AS max_fee,
    avg(fee::DOUBLE) AS mean_fee, median(fee::DOUBLE) AS median_fee
FROM {{current_fees}} JOIN (SELECT DISTINCT toll_plaza_num, state_name FROM toll_summary) ON toll_plaza_num = plaza_num
GROUP BY ALL
