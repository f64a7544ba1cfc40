WITH parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(token, '[0-9]{2}-[A-Za-z]+-[0-9]{4}') AND right(token, 4) >= '1900'
            THEN try_strptime(token, ['%d-%B-%Y', '%d-%b-%Y'])::DATE END
        FOR token IN [date_of_fee_notification, commercial_operation_data]
            || coalesce(string_split(concessions_period, ' to '), [])
    ] AS days
    FROM (SELECT DISTINCT * FROM toll_revenue)
)
SELECT page_id, plaza_num, days[1] AS fee_notified_on, days[2] AS opened_on,
    CASE WHEN len(days) = 4 AND days[3] <= days[4] THEN days[3] END AS concession_start,
    CASE WHEN len(days) = 4 AND days[3] <= days[4] THEN days[4] END AS concession_end,
    (date_of_fee_notification IS NOT NULL AND fee_notified_on IS NULL)::INT
        + (commercial_operation_data IS NOT NULL AND opened_on IS NULL)::INT
        + (concessions_period IS NOT NULL AND concession_start IS NULL)::INT AS unreadable
FROM parsed
