-- The fee rows that name a vehicle type and a readable single-trip fee.
SELECT *, try_cast(replace(single_fee, ',', '') AS DECIMAL(11, 2)) AS fee
FROM toll_fees
WHERE vehicle_type IS NOT NULL AND regexp_full_match(replace(single_fee, ',', ''), '[0-9]{1,9}(\.[0-9]{1,2})?')
