WITH pages AS (
    SELECT page_id, regexp_extract_all(markup,
        '(?is)<table(?:\s[^<>]*)?\sclass\s*=\s*'
        || '(?-i:"(?:[^"]*\s)?tollinfotbl(?:\s[^"]*)?"|''(?:[^'']*\s)?tollinfotbl(?:\s[^'']*)?'')'
        || '[^<>]*>(.*?)</table\s*>', 1) AS parts
    FROM {{uncommented_pages}}
), page_tables AS (
    SELECT page_id, unnest(range(len(parts)))::INT AS table_pos,
        regexp_extract_all(unnest(parts), '(?is)<tr(?:[\s/][^<>]*)?>(.*?)</tr\s*>', 1) AS table_rows
    FROM pages
), page_rows AS (
    SELECT page_id, table_pos, unnest(range(len(table_rows)))::INT AS row_pos,
        regexp_extract_all(unnest(table_rows), '(?is)<t[dh](?:[\s/][^<>]*)?>(.*?)</t[dh]\s*>', 1) AS cells
    FROM page_tables
), page_cells AS (
    SELECT page_id, table_pos, row_pos, unnest(range(len(cells)))::INT AS cell_pos,
        regexp_replace(unnest(cells), '(?i)<br(?:[\s/][^<>]*)?>', ' ', 'g') AS content
    FROM page_rows
), cleaned AS (
    SELECT *, trim(regexp_replace({{text_of_content}}, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS shown FROM page_cells
)
SELECT page_id, table_pos, row_pos, cell_pos,
    CASE WHEN shown NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN shown END AS cell_text
FROM cleaned
