-- Each listing response once, with its verdict and the HTML grid of a usable one.
SELECT response_id, crawl_id, fetched_at,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(body, '$.d') = 'VARCHAR' THEN 'ok'
        ELSE 'no_grid'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN json_extract_string(body, '$.d') END AS grid
FROM (SELECT DISTINCT * FROM listing_responses)
