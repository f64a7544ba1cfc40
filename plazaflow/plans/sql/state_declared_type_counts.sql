SELECT state_name, count(*) AS no_of_tolls,
    count(*) FILTER (name = 'BOT') AS tot_no_of_bot,
    count(*) FILTER (name = 'PublicFunded') AS tot_no_of_public_funded,
    count(*) FILTER (name = 'Annuity') AS tot_no_of_annuity,
    count(*) FILTER (name = 'OMT') AS tot_no_of_omt,
    count(*) FILTER (name NOT IN ('BOT', 'PublicFunded', 'Annuity', 'OMT')) AS tot_no_of_other,
    row_number() OVER (ORDER BY count(*), state_name)::INT AS sort_pos
FROM (SELECT state_name, {{type_name}} AS name FROM toll_merged)
GROUP BY state_name
