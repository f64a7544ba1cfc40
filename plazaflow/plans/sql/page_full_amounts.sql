WITH measures (fact_label, measure) AS (
    VALUES ('Cumulative Toll Revenue (in Rs. Cr.)', 'revenue'), ('Traffic (PCU/day)', 'traffic'),
        ('Target Traffic (PCU/day)', 'target_traffic')
), figures AS (
    SELECT *, regexp_extract_all(split_part(fact_value, '(', 1), '[0-9]+(,[0-9]+)*(\.[0-9]+)?')[1] AS figure
    FROM {{page_facts_all_labels}} JOIN measures USING (fact_label)
)
SELECT page_id, measure, replace(figure, ',', '')::DOUBLE AS amount, coalesce(figure LIKE '%,%', false) AS is_shortened,
    regexp_extract_all(fact_value, '[0-9]{2}-[A-Za-z]+-[0-9]{4}')[1] AS as_on
FROM figures
