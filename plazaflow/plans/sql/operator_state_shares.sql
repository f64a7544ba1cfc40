WITH shares AS (
    SELECT state_name, lower(trim(name_of_operator, ' ')) AS operator_name, count(DISTINCT plaza_num) AS plazas,
        sum(cumulative_toll_revenue)::BIGINT AS tot_revenue,
        tot_revenue / sum(tot_revenue) OVER (PARTITION BY state_name) AS revenue_share
    FROM {{current_merged_rows}}
    WHERE operator_name <> '' AND cumulative_toll_revenue > 0
    GROUP BY state_name, operator_name
)
SELECT *, sum(revenue_share ** 2) OVER (PARTITION BY state_name) AS state_concentration FROM shares
