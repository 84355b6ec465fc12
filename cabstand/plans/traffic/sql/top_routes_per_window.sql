WITH routes AS (
    SELECT
        time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2021-12-31 22:00:00')
            AS window_start,
        pickup_zone, dropoff_zone, count(*) AS n_trips, avg(total_amount) AS avg_total_amount
    FROM $cross_zone_trips
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (
        PARTITION BY window_start
        ORDER BY n_trips DESC, pickup_zone, dropoff_zone)::INTEGER AS place,
    pickup_zone, dropoff_zone, n_trips, avg_total_amount
FROM routes
QUALIFY place <= 10
