WITH found AS (
    SELECT page_id,
        regexp_extract(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '(?:^|&)TollPlazaID(?:=([^&]*)|&|$)', 1) AS number,
        regexp_extract_all(markup,
            '(?is)<[a-z][^<>]*\sclass\s*=\s*(?-i:"(?:[^"]*\s)?PA15(?:\s[^"]*)?"|''(?:[^'']*\s)?PA15(?:\s[^'']*)?'')'
            || '[^<>]*>.*?<p(?:[\s/][^<>]*)?>.*?<lable(?:[\s/][^<>]*)?>(.*?)</lable\s*>', 1)[1] AS content
    FROM {{uncommented_pages}}
), headed AS (
    SELECT *, {{text_of_content}} AS heading FROM found
), parts AS (
    SELECT *, regexp_extract_all(heading, '\(([^)]+)\)*', 1)[-1] AS operation_type,
        replace(heading, operation_type, '') AS remainder,
        regexp_replace(regexp_extract_all(remainder, '([^(]+?)[\t-\r\x85\pZ]*\([^)]*\)', 1)[1],
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS base
    FROM headed
)
SELECT page_id, CASE WHEN regexp_full_match(number, '[0-9]+') THEN try_cast(number AS BIGINT) END AS plaza_num,
    heading, operation_type,
    base || coalesce(' ' || regexp_extract_all(replace(remainder, base, ''), '\([\pL\pN_]+\)')[1], '') AS plaza_name
FROM parts
