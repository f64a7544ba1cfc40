WITH latest AS (
    SELECT * FROM toll_merged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state_name, plaza_num
        ORDER BY fetched_at DESC, page_id DESC, cumulative_toll_revenue DESC, toll_plaza_name
    )
)
SELECT state_name, plaza_num, toll_plaza_name, cumulative_toll_revenue,
    rank() OVER (PARTITION BY state_name ORDER BY cumulative_toll_revenue DESC)::INT AS revenue_rank,
    cumulative_toll_revenue / sum(cumulative_toll_revenue) OVER (PARTITION BY state_name) AS state_share
FROM latest
WHERE cumulative_toll_revenue > 0
QUALIFY revenue_rank <= 10
