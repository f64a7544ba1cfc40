WITH compared AS (
    SELECT *, [plaza_name, operation_type, concessionaire, fee_rule] AS terms,
        terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY plaza_num ORDER BY fetched_at, page_id) AS is_start
    FROM (SELECT DISTINCT * FROM toll_revenue)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY plaza_num ORDER BY fetched_at, page_id)::INT AS version_no
    FROM compared
)
SELECT plaza_num, version_no, plaza_name, operation_type, concessionaire, fee_rule, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY plaza_num ORDER BY version_no) AS valid_to, count(*) AS pages
FROM numbered
GROUP BY plaza_num, version_no, plaza_name, operation_type, concessionaire, fee_rule
