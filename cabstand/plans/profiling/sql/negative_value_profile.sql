UNPIVOT (
    SELECT count(if(COLUMNS(*) < 0, 1, NULL))
    FROM (
        SELECT tip_amount, tolls_amount, trip_distance, total_amount, passenger_count, fare_amount
        FROM trips
    )
) ON COLUMNS(*) INTO NAME column_name VALUE n_negative
