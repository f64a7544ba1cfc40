WITH measures (measure, fact_label, is_digit_run) AS (
    VALUES ('capital_cost', 'Capital Cost of Project (in Rs. Cr.)', false),
        ('cumulative_toll_revenue', 'Cumulative Toll Revenue (in Rs. Cr.)', true),
        ('design_capacity', 'Design Capacity (PCU)', false),
        ('traffic', 'Traffic (PCU/day)', true),
        ('target_traffic', 'Target Traffic (PCU/day)', true)
), shown AS (
    SELECT crawl_id, state_name, unnest(map_keys(facts)) AS fact_label, unnest(map_values(facts)) AS fact_value,
        string_split(fact_value, ',') AS pieces
    FROM {{listing_job}} JOIN {{judged_pages}} USING (crawl_id)
    WHERE reason IS NULL AND toll_plaza_num = plaza_num AND toll_plaza_name = plaza_name
), stripped AS (
    -- A comma goes if it follows a digit and precedes a group of three digits, or one of two and a further group.
    SELECT *, array_to_string([
        CASE
            WHEN i = 1 OR regexp_matches(pieces[i - 1], '\p{Nd}$')
                AND regexp_matches(array_to_string(pieces[i:], ','), '^(\p{Nd}{3}(\P{Nd}|$)|\p{Nd}{2},\p{Nd})')
            THEN piece ELSE ',' || piece
        END
        FOR piece, i IN pieces
    ], '') AS plain_value
    FROM shown JOIN measures USING (fact_label)
), converted AS (
    SELECT *, [
        coalesce(try_cast(regexp_extract(
            CASE WHEN is_digit_run THEN regexp_extract(figure, '\p{Nd}+') ELSE figure END,
            '^([+-]?[0-9]+)(\.[0-9]*)?$', 1
        ) AS INT), 0)
        FOR figure IN [fact_value, plain_value]
    ] AS figures
    FROM stripped
)
SELECT crawl_id, state_name, measure, sum(figures[1])::BIGINT AS published_total,
    sum(figures[2])::BIGINT AS commas_read_total,
    1 - published_total / nullif(commas_read_total, 0) AS lost_share
FROM converted
GROUP BY crawl_id, state_name, measure
