-- Each detail page once, with its identity, its facts by label and the reason if it cannot be loaded.
WITH facts AS (
    SELECT page_id, map(list(fact_label), list(fact_value)) AS facts FROM {{page_facts_all_labels}} GROUP BY ALL
)
SELECT page_id, crawl_id, fetched_at, url, plaza_num, plaza_name, operation_type, facts,
    CASE
        WHEN plaza_num IS NULL THEN 'no_id'
        WHEN heading IS NULL THEN 'no_heading'
        WHEN page_id NOT IN (SELECT page_id FROM {{page_rows}} WHERE table_pos = 0 AND row_pos > 0 AND has_text)
            THEN 'no_fee_table'
        WHEN facts IS NULL OR NOT list_has_all(map_keys(facts), [
            'Date of fee notification', 'Cumulative Toll Revenue (in Rs. Cr.)', 'Target Traffic (PCU/day)',
            'Traffic (PCU/day)', 'Fee Rule', 'Name / Contact Details of Incharge'
        ]) THEN 'missing_label'
        WHEN operation_type IS NULL THEN 'no_type'
        WHEN plaza_name IS NULL THEN 'no_name'
    END AS reason
FROM (SELECT DISTINCT page_id, crawl_id, fetched_at, url FROM plaza_pages)
JOIN {{page_headings}} USING (page_id)
LEFT JOIN facts USING (page_id)
