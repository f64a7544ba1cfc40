WITH pairs AS (
    SELECT * FROM {{listing_job}} JOIN {{detail_revenue_job}} USING (crawl_id)
    WHERE toll_plaza_num = plaza_num AND toll_plaza_name = plaza_name
), counted AS MATERIALIZED (
    SELECT *, 'TotNoOf' || {{type_name}} AS own_column FROM {{merged_pairs}}
)
SELECT crawl_id, state_name, count_column, count(*) FILTER (own_column = count_column) AS type_count,
    sum(capital_cost)::BIGINT AS tot_capital_cost, sum(cumulative_toll_revenue)::BIGINT AS tot_revenue,
    sum(design_capacity)::BIGINT AS tot_design_capacity, sum(traffic)::BIGINT AS tot_traffic,
    sum(target_traffic)::BIGINT AS tot_target_traffic, count(*) AS no_of_tolls
FROM counted JOIN (SELECT DISTINCT crawl_id, own_column AS count_column FROM counted) USING (crawl_id)
GROUP BY ALL
