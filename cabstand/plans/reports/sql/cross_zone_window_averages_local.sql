WITH windows AS (
    SELECT
        time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2021-12-31 22:00:00')
            AS utc_start,
        avg(trip_distance) AS avg_trip_distance,
        avg(total_amount) AS avg_total_amount
    FROM trips
    JOIN zones origin ON pulocationid = origin.locationid
    JOIN zones destination ON dolocationid = destination.locationid
    WHERE origin.zone IS DISTINCT FROM destination.zone
        -- Athens is two hours ahead of UTC in winter and three in summer.
        AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-31 22:00:00'
        AND tpep_dropoff_datetime < TIMESTAMP '2022-06-30 21:00:00'
        AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
        AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0
    GROUP BY 1
)
SELECT
    timezone('Europe/Athens', timezone('UTC', utc_start)) AS window_start,
    timezone('Europe/Athens', timezone('UTC', utc_start + INTERVAL 360 HOUR)) AS window_end,
    avg_trip_distance,
    avg_total_amount
FROM windows
ORDER BY 1
