SELECT
    CASE grouping(state_name, operation_type, nh_no)
        WHEN 1 THEN 'state_type' WHEN 3 THEN 'state' WHEN 5 THEN 'type' WHEN 6 THEN 'highway' ELSE 'total'
    END AS level_name,
    state_name, operation_type, nh_no, count(DISTINCT plaza_num) AS plazas,
    sum(capital_cost)::BIGINT AS tot_capital_cost, sum(cumulative_toll_revenue)::BIGINT AS tot_revenue,
    sum(design_capacity)::BIGINT AS tot_design_capacity, sum(traffic)::BIGINT AS tot_traffic,
    sum(target_traffic)::BIGINT AS tot_target_traffic, count(*) AS no_of_tolls
FROM {{current_merged_rows}}
GROUP BY GROUPING SETS ((state_name, operation_type), (state_name), (operation_type), (nh_no), ())
HAVING count(*) > 0
