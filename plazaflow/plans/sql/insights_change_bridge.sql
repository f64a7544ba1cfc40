WITH steps AS (
    SELECT crawl_id, lag(crawl_id) OVER (ORDER BY crawl_id) AS previous_crawl_id
    FROM crawl_runs WHERE finished_at IS NOT NULL AND crawl_id IN (SELECT crawl_id FROM toll_merged)
    QUALIFY previous_crawl_id IS NOT NULL
), plazas AS (
    SELECT crawl_id AS seen_in, state_name, plaza_num, measure, sum(figure) AS total,
        last(figure ORDER BY fetched_at, page_id, figure)::BIGINT AS newest
    FROM (
        UNPIVOT toll_merged ON capital_cost, cumulative_toll_revenue, design_capacity, traffic, target_traffic
        INTO NAME measure VALUE figure
    )
    GROUP BY ALL
), compared AS (
    SELECT crawl_id, previous_crawl_id, state_name, measure, old.total AS old_total, new.total AS new_total,
        old.newest AS old_value, new.newest AS new_value
    FROM (SELECT * FROM steps JOIN plazas ON seen_in = previous_crawl_id) AS old
    FULL JOIN (SELECT * FROM steps JOIN plazas ON seen_in = crawl_id) AS new
        USING (crawl_id, previous_crawl_id, state_name, plaza_num, measure)
)
SELECT crawl_id, state_name, measure, previous_crawl_id,
    coalesce(sum(old_total), 0)::BIGINT AS previous_total,
    coalesce(sum(new_total), 0)::BIGINT AS current_total,
    coalesce(sum(new_value) FILTER (old_value IS NULL), 0)::BIGINT AS gained_change,
    coalesce(sum(-old_value) FILTER (new_value IS NULL), 0)::BIGINT AS lost_change,
    coalesce(sum(new_value - old_value) FILTER (old_value = 0 OR new_value = 0), 0)::BIGINT AS unknown_change,
    coalesce(sum(new_value - old_value) FILTER (old_value <> 0 AND new_value <> 0), 0)::BIGINT AS real_change,
    current_total - previous_total - gained_change - lost_change - unknown_change - real_change AS repeats_change
FROM compared
GROUP BY crawl_id, state_name, measure, previous_crawl_id
