-- Fees are taken in paise, so that all halves and distances are exact in floating point.
WITH latest AS (
    SELECT crawl_id, vehicle_type, plaza_num, first(fee ORDER BY fetched_at DESC, page_id DESC, row_index) AS fee
    FROM {{single_fees}}
    GROUP BY ALL
), centred AS (
    SELECT *, (fee * 100)::BIGINT AS paise, median(paise) OVER (PARTITION BY crawl_id, vehicle_type) AS middle
    FROM latest
), spread AS (
    SELECT *, median(abs(paise - middle)) OVER (PARTITION BY crawl_id, vehicle_type) AS deviation FROM centred
)
SELECT crawl_id, vehicle_type, plaza_num, fee, middle / 100 AS median_fee, deviation / 100 AS median_deviation
FROM spread
WHERE deviation > 0 AND abs(paise - middle) > 6 * deviation
