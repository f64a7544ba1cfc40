WITH timed AS (
    SELECT *, date_diff('microsecond', max(fetched_at) OVER (PARTITION BY plaza_num), fetched_at) / 86400e6 AS days
    FROM {{revenue_readings}}
)
SELECT plaza_num, count(*) AS readings, max(fetched_at) AS last_fetched_at,
    regr_slope(revenue_cr, days) AS slope_per_day, regr_intercept(revenue_cr, days) + 365 * slope_per_day AS forecast_cr
FROM timed
GROUP BY plaza_num
HAVING count(*) >= 3 AND count(DISTINCT fetched_at) > 1
