WITH windows AS (
    SELECT timezone('Europe/Athens', TIMESTAMP '2022-01-01') + to_hours(360 * i) AS opens,
        opens + to_hours(360) AS closes
    FROM range(13) AS numbers (i)
)
SELECT timezone('Europe/Athens', opens) AS window_start,
    timezone('Europe/Athens', closes) AS window_end,
    count(*) AS n_rows
FROM trips
JOIN windows ON tpep_dropoff_datetime >= timezone('UTC', opens)
    AND tpep_dropoff_datetime < timezone('UTC', closes)
GROUP BY ALL
