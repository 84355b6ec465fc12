SELECT pulocationid, dropoff_date,
    row_number() OVER (
        PARTITION BY pulocationid, dropoff_date
        ORDER BY total_amount DESC, tpep_dropoff_datetime)::INTEGER AS place,
    tpep_dropoff_datetime, total_amount
FROM $clean
WHERE pulocationid IS NOT NULL
QUALIFY place <= 3
