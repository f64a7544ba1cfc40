WITH stripped AS (
    SELECT operation_type AS raw_type, replace(operation_type, '(Toll', '') AS operation_type, plaza_num
    FROM toll_revenue
), named AS (
    SELECT *, 'TotNoOf' || {{type_name}} AS count_column FROM stripped
)
SELECT raw_type AS operation_type, named.operation_type AS merged_type, count_column, count(*) AS revenue_rows,
    count(DISTINCT plaza_num) AS plazas,
    count(DISTINCT count_column) OVER (PARTITION BY lower(count_column)) > 1 AS case_clash
FROM named
GROUP BY raw_type, named.operation_type, count_column
