WITH folded AS (
    SELECT *, [
        replace(name, '&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
            .replace('&nbsp;', ' ').replace('&amp;', '&').nfc_normalize().lower()
            .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim(' ')
        FOR name IN [plaza_name, toll_plaza_name]
    ] AS forms
    FROM toll_revenue JOIN toll_summary ON plaza_num = toll_plaza_num
)
SELECT DISTINCT page_id, toll_plaza_name, state_name, plaza_num, plaza_name, forms[1] AS folded_name,
    plaza_name = toll_plaza_name AS is_exact
FROM folded
WHERE forms[1] = forms[2]
