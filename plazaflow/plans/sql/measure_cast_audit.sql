WITH texts AS (
    SELECT crawl_id, measure, regexp_replace(shown, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS bare
    FROM (SELECT DISTINCT * FROM toll_revenue) UNPIVOT INCLUDE NULLS (shown FOR measure IN (
        capital_cost_cr, cumulative_toll_revenue_cr, design_capacity_pcu, traffic_pcu_day, target_traffic_pcu_day
    ))
), classed AS (
    SELECT crawl_id, measure,
        CASE
            WHEN bare IS NULL THEN 'null'
            WHEN NOT regexp_full_match(bare, '[+-]?[0-9]*\.?[0-9]*') OR NOT regexp_matches(bare, '[0-9]')
                THEN 'unreadable'
            WHEN (split_part(bare, '.', 1) || '.0')::DOUBLE NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
            WHEN regexp_matches(split_part(bare, '.', 2), '[1-9]') THEN 'cut'
            ELSE 'kept'
        END AS outcome
    FROM texts
)
SELECT crawl_id, measure, count(*) AS pages, count(*) FILTER (outcome = 'null') AS null_values,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_values,
    count(*) FILTER (outcome = 'overflow') AS overflow_values, count(*) FILTER (outcome = 'cut') AS cut_values,
    count(*) FILTER (outcome = 'kept') AS kept_values
FROM classed
GROUP BY ALL
