WITH terms AS (
    SELECT replace(operation_type, '(Toll', '') AS operation_type,
        regexp_extract_all(concessions_period, '[0-9]{4}')::INT[] AS years
    FROM {{revenue_upsert}}
    WHERE regexp_full_match(concessions_period, '[0-9]{2}-[A-Za-z]+-[0-9]{4} to [0-9]{2}-[A-Za-z]+-[0-9]{4}')
)
SELECT calendar_year, operation_type, count(*) AS running_count,
    count(*) FILTER (calendar_year = years[1]) AS starting_count,
    count(*) FILTER (calendar_year = years[2]) AS ending_count
FROM (SELECT *, unnest(generate_series(years[1], years[2]))::INT AS calendar_year FROM terms)
GROUP BY ALL
