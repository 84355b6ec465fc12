WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n_trips,
        list(floor(duration)::BIGINT ORDER BY duration) AS ascending
    FROM $clean
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND duration >= 1
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, n_trips,
    ascending[(n_trips + 1) // 2] AS median_seconds,
    ascending[(9 * n_trips + 9) // 10] AS p90_seconds
FROM routes
