-- The trips that pass the cleaning rule, with the calendar fields of their drop-off.
SELECT *,
    month(tpep_dropoff_datetime)::INTEGER AS dropoff_month,
    tpep_dropoff_datetime::DATE AS dropoff_date,
    dayofweek(tpep_dropoff_datetime)::INTEGER + 1 AS dropoff_day,
    hour(tpep_dropoff_datetime)::INTEGER AS dropoff_hour,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS duration
FROM trips
WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01'
    AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
    AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0
