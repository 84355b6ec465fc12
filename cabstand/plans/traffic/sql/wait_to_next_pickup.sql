WITH pickups AS (
    SELECT DISTINCT pulocationid AS place, tpep_pickup_datetime AS moment
    FROM $clean
    WHERE tpep_pickup_datetime IS NOT NULL
), waits AS (
    SELECT dolocationid, dropoff_hour,
        (epoch_us(moment) - epoch_us(tpep_dropoff_datetime)) / 1e6 AS wait
    FROM $clean
    ASOF LEFT JOIN pickups ON dolocationid = place AND tpep_dropoff_datetime < moment
    WHERE dolocationid IS NOT NULL
)
SELECT dolocationid, dropoff_hour, count(*) AS n_dropoffs,
    count(*) FILTER (wait <= 3600) AS n_matched,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
