WITH known AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', fetched_at), (SELECT max(fetched_at) FROM toll_merged), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM toll_merged
), standing AS (
    SELECT * FROM known
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, state_name, plaza_num
        ORDER BY fetched_at DESC, page_id DESC, cumulative_toll_revenue DESC, traffic DESC
    )
)
SELECT month_start, state_name, count(*) AS plazas, count(*) FILTER (fetched_at < month_start) AS carried_plazas,
    sum(cumulative_toll_revenue)::BIGINT AS tot_revenue, sum(traffic)::BIGINT AS tot_traffic
FROM standing
GROUP BY ALL
