-- Every grid row with its cells and plaza number.
WITH spans AS (
    SELECT *, regexp_extract_all(grid, '(?s)<tr>(.*?)</tr>', 1) AS texts FROM {{opened_responses}}
), split AS (
    SELECT response_id, crawl_id, fetched_at, unnest(range(len(texts)))::INT AS row_pos, unnest(texts) AS row_text
    FROM spans
), linked AS (
    SELECT *, regexp_extract_all(row_text, '(?s)<td>(.*?)</td>', 1) AS cells,
        regexp_extract_all(cells[4], '\p{Nd}+')[1] AS digits
    FROM split
)
-- Every script encodes 0 to 9 in a row, so a digit's value is the number of digits just before it, modulo ten.
SELECT *, try_cast(array_to_string([
    (list_position([regexp_matches(chr(greatest(unicode(digit) - back, 32)::INT), '\p{Nd}')
        FOR back IN range(1, 52)], false) - 1) % 10
    FOR digit IN regexp_extract_all(digits, '.')
], '') AS BIGINT) AS toll_plaza_num
FROM linked
