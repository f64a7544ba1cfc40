WITH split AS (
    SELECT doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered
          FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS repeated,
           n_words < 10 OR 100 * repeated > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS size, count_if(base_failed OR 10 * n_symbols > word_chars OR n_dup_lines > 10) AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failures / size) AS mean, var_samp(failures / size) AS spread, avg(1 / size) AS chance,
           CASE WHEN spread > 0 AND chance < 1
                THEN greatest(1 / greatest((spread / (mean * (1 - mean)) - chance) / (1 - chance), 1 / 10001) - 1, 2)
                ELSE 10000 END AS weight
    FROM hosts
), rejected AS (
    SELECT source FROM hosts, prior WHERE (failures + mean * weight) / (size + weight) > 0.5
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND rejected.source IS NULL AS kept, rejected.source IS NOT NULL AS host_rejected
FROM measured LEFT JOIN rejected ON measured.source = rejected.source
