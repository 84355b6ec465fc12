WITH measured AS (
    SELECT *,
        unnest(['tip_amount', 'tolls_amount', 'trip_distance',
            'total_amount', 'passenger_count', 'fare_amount']) AS measure,
        unnest([tip_amount, tolls_amount, trip_distance,
            total_amount, passenger_count, fare_amount]) AS amount
    FROM $clean
)
SELECT measure, $trip_columns
FROM measured
QUALIFY rank() OVER (PARTITION BY measure ORDER BY amount DESC) = 1
