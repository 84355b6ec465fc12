WITH messages AS (
    SELECT DISTINCT message_id, date_trunc('hour', tpep_dropoff_datetime) AS hour_start,
        (epoch_us(sent_at) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS delay
    FROM trip_feed
    WHERE NOT withdrawn AND tpep_dropoff_datetime IS NOT NULL
)
SELECT hour_start,
    count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay BETWEEN 0 AND 7200) AS n_on_time,
    count(*) FILTER (delay > 7200) AS n_late
FROM messages
GROUP BY ALL
