SELECT time_bucket(INTERVAL 15 DAY, tpep_dropoff_datetime, TIMESTAMP '2022-01-01') AS window_start,
    window_start + INTERVAL 15 DAY AS window_end,
    count(*) AS n_rows,
    min(tpep_dropoff_datetime) AS first_dropoff,
    max(tpep_dropoff_datetime) AS last_dropoff
FROM trips
WHERE tpep_dropoff_datetime IS NOT NULL
GROUP BY 1
