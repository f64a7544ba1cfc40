WITH counted AS (
    SELECT *, 'TotNoOf' || {{type_name}} AS count_column FROM toll_merged
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT count_column) FROM counted)) AS count_column FROM {{state_figures}}
)
SELECT state_name, count_column, coalesce(found, 0) AS type_count, grid.* EXCLUDE (state_name, count_column)
FROM grid
LEFT JOIN (SELECT state_name, count_column, count(*) AS found FROM counted GROUP BY ALL)
    USING (state_name, count_column)
