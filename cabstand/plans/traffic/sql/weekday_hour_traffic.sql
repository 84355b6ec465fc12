WITH marked AS (
    SELECT *, duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100 AS timed
    FROM $clean
)
SELECT dropoff_day, dropoff_hour, count(*) AS n_trips,
    sum(passenger_count) AS sum_passenger_count, max(passenger_count) AS max_passenger_count,
    sum(trip_distance) FILTER (timed) / sum(duration / 3600) FILTER (timed) AS speed_mph
FROM marked
GROUP BY ALL
