WITH split AS (
    SELECT line_id, list_transform(string_split(raw_line, ','), lambda x: nullif(x, '')) AS parts
    FROM trip_lines
    WHERE raw_line <> '' AND raw_line NOT ILIKE 'vendorid,%'
), judged AS (
    SELECT line_id,
        CASE
            WHEN len(parts) <> 19 THEN 'field_count'
            WHEN list_bool_and(list_transform(parts, lambda x, i: CASE
                WHEN x IS NULL OR i = 7 THEN true
                WHEN i IN (1, 8, 9, 10) THEN regexp_full_match(x, '-?[0-9]{1,18}')
                WHEN i IN (2, 3) THEN len(x) = 19 AND x NOT LIKE '0000%' AND x IS NOT DISTINCT FROM
                    strftime(try_strptime(x, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                ELSE regexp_full_match(x, '-?[0-9]{1,18}(\.[0-9]+)?') OR lower(x) = 'nan'
            END)) THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        if(status = 'ok', parts, NULL) AS f
    FROM split
)
SELECT line_id, status,
    f[1]::BIGINT AS vendorid,
    f[2]::TIMESTAMP AS tpep_pickup_datetime,
    f[3]::TIMESTAMP AS tpep_dropoff_datetime,
    f[4]::DOUBLE AS passenger_count,
    f[5]::DOUBLE AS trip_distance,
    f[6]::DOUBLE AS ratecodeid,
    f[7] AS store_and_fwd_flag,
    f[8]::BIGINT AS pulocationid,
    f[9]::BIGINT AS dolocationid,
    f[10]::BIGINT AS payment_type,
    f[11]::DOUBLE AS fare_amount,
    f[12]::DOUBLE AS extra,
    f[13]::DOUBLE AS mta_tax,
    f[14]::DOUBLE AS tip_amount,
    f[15]::DOUBLE AS tolls_amount,
    f[16]::DOUBLE AS improvement_surcharge,
    f[17]::DOUBLE AS total_amount,
    f[18]::DOUBLE AS congestion_surcharge,
    f[19]::DOUBLE AS airport_fee
FROM judged
