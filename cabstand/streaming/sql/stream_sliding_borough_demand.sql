WITH spread AS (
    SELECT borough, total_amount,
        time_bucket(INTERVAL 15 MINUTE, tpep_dropoff_datetime) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM $clean
    JOIN zones ON dolocationid = locationid
    WHERE borough IS NOT NULL
)
SELECT borough, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS n_trips, sum(total_amount) AS sum_total_amount
FROM spread
GROUP BY ALL
