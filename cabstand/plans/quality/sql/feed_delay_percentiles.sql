WITH first_reports AS (
    SELECT DISTINCT ON (ride_id) vendorid,
        floor((epoch_us(sent_at) - epoch_us(tpep_dropoff_datetime)) / 1e6)::BIGINT AS delay
    FROM trip_feed
    WHERE NOT withdrawn AND tpep_dropoff_datetime IS NOT NULL
    ORDER BY ride_id, sent_at, message_id
), vendors AS (
    SELECT vendorid, count(*) AS n_rides, list(delay ORDER BY delay) AS ascending
    FROM first_reports
    GROUP BY vendorid
)
SELECT vendorid, n_rides,
    ascending[(50 * n_rides + 99) // 100] AS p50_seconds,
    ascending[(90 * n_rides + 99) // 100] AS p90_seconds,
    ascending[(99 * n_rides + 99) // 100] AS p99_seconds
FROM vendors
