-- The totals and the row count per state of "counted", merged rows in the enclosing query.
SELECT state_name, sum(capital_cost)::BIGINT AS tot_capital_cost, sum(cumulative_toll_revenue)::BIGINT AS tot_revenue,
    sum(design_capacity)::BIGINT AS tot_design_capacity, sum(traffic)::BIGINT AS tot_traffic,
    sum(target_traffic)::BIGINT AS tot_target_traffic, count(*) AS no_of_tolls
FROM counted
GROUP BY ALL
