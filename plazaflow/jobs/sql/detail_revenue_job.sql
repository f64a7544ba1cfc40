SELECT page_id, crawl_id, fetched_at, plaza_num, plaza_name, operation_type,
    regexp_extract_all(facts['Date of fee notification'], '\p{Nd}{2}-[A-Za-z]+-\p{Nd}{4}')[1]
        AS date_of_fee_notification,
    facts['Commercial Operation Data'] AS commercial_operation_data,
    regexp_extract_all(facts['Fee Rule'], '\p{Nd}+')[1] AS fee_rule,
    facts['Capital Cost of Project (in Rs. Cr.)'] AS capital_cost_cr,
    regexp_extract_all(facts['Cumulative Toll Revenue (in Rs. Cr.)'], '\p{Nd}+')[1] AS cumulative_toll_revenue_cr,
    facts['Concessions Period'] AS concessions_period,
    facts['Design Capacity (PCU)'] AS design_capacity_pcu,
    regexp_extract_all(facts['Traffic (PCU/day)'], '\p{Nd}+')[1] AS traffic_pcu_day,
    regexp_extract_all(facts['Target Traffic (PCU/day)'], '\p{Nd}+')[1] AS target_traffic_pcu_day,
    facts['Name of Concessionaire / OMT Contractor'] AS concessionaire,
    trim(regexp_extract_all(facts['Name / Contact Details of Incharge'], '([^/]*)/', 1)[1], ' ') AS contact_name,
    regexp_extract_all(facts['Name / Contact Details of Incharge'], '\p{Nd}+')[1] AS contact_phone
FROM {{judged_pages}}
WHERE reason IS NULL
