SELECT crawl_id, state_name, type_name,
    sum(capital_cost)::BIGINT AS tot_capital_cost, sum(cumulative_toll_revenue)::BIGINT AS tot_revenue,
    sum(design_capacity)::BIGINT AS tot_design_capacity, sum(traffic)::BIGINT AS tot_traffic,
    sum(target_traffic)::BIGINT AS tot_target_traffic, count(*) AS no_of_tolls, max(fetched_at) AS last_fetched_at
FROM (SELECT *, {{type_name}} AS type_name FROM toll_merged)
GROUP BY ALL
