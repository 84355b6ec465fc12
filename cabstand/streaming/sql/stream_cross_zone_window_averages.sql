SELECT
    time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2021-12-31 22:00:00')
        AS window_start,
    window_start + INTERVAL 15 DAY AS window_end,
    count(*) AS n_trips,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount
FROM $cross_zone_trips
GROUP BY 1
