WITH hourly AS (
    SELECT pulocationid, dropoff_date, dropoff_hour, count(*) AS n
    FROM $clean
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT pulocationid, dropoff_date, sum(n)::BIGINT AS n_trips,
        first(dropoff_hour ORDER BY n DESC, dropoff_hour) AS peak_hour
    FROM hourly
    GROUP BY ALL
)
SELECT d.pulocationid, d.dropoff_date, d.n_trips,
    coalesce(sum(earlier.n_trips), 0)::BIGINT AS prior_trips, d.peak_hour
FROM daily d
LEFT JOIN daily earlier ON earlier.pulocationid = d.pulocationid
    AND d.dropoff_date - earlier.dropoff_date BETWEEN 1 AND 28
WHERE d.dropoff_date >= DATE '2022-01-29' AND d.n_trips >= 5
GROUP BY d.pulocationid, d.dropoff_date, d.n_trips, d.peak_hour
HAVING 28 * d.n_trips > 3 * prior_trips
