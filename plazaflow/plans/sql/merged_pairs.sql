-- The rows of "pairs", a join of listing and revenue rows in the enclosing query, in the merged table's form.
WITH converted AS (
    SELECT *, [
        coalesce(try_cast(regexp_extract(figure, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS INT), 0)
        FOR figure IN [
            capital_cost_cr, cumulative_toll_revenue_cr, design_capacity_pcu, traffic_pcu_day, target_traffic_pcu_day
        ]
    ] AS figures
    FROM pairs
)
SELECT page_id, crawl_id, fetched_at, toll_plaza_num, plaza_num, toll_plaza_name, state_name, nh_no,
    toll_plaza_location, replace(operation_type, '(Toll', '') AS operation_type,
    date_of_fee_notification AS fee_notification_date, commercial_operation_data AS commercial_operation_date,
    fee_rule, concessionaire AS name_of_operator, contact_name, contact_phone, figures[1] AS capital_cost,
    figures[2] AS cumulative_toll_revenue, figures[3] AS design_capacity, figures[4] AS traffic,
    figures[5] AS target_traffic
FROM converted
