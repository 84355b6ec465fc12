SELECT $trip_columns, file_month,
    concat_ws(',',
        CASE WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_null'
            WHEN tpep_dropoff_datetime::DATE NOT BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
            THEN 'dropoff_outside' END,
        CASE WHEN tip_amount IS NULL THEN 'tip_amount_null'
            WHEN tip_amount < 0 THEN 'tip_amount_negative' END,
        CASE WHEN tolls_amount IS NULL THEN 'tolls_amount_null'
            WHEN tolls_amount < 0 THEN 'tolls_amount_negative' END,
        CASE WHEN trip_distance IS NULL THEN 'trip_distance_null'
            WHEN trip_distance < 0 THEN 'trip_distance_negative' END,
        CASE WHEN total_amount IS NULL THEN 'total_amount_null'
            WHEN total_amount < 0 THEN 'total_amount_negative' END,
        CASE WHEN passenger_count IS NULL THEN 'passenger_count_null'
            WHEN passenger_count < 0 THEN 'passenger_count_negative' END,
        CASE WHEN fare_amount IS NULL THEN 'fare_amount_null'
            WHEN fare_amount < 0 THEN 'fare_amount_negative' END) AS reasons
FROM trips
WHERE reasons <> ''
