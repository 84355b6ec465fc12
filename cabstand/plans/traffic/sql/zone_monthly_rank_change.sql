WITH ranked AS (
    SELECT dropoff_month, zone AS dropoff_zone, count(*) AS n_trips,
        rank() OVER (PARTITION BY dropoff_month ORDER BY count(*) DESC)::INTEGER AS place
    FROM $clean
    JOIN zones ON dolocationid = locationid
    WHERE zone IS NOT NULL
    GROUP BY 1, 2
)
SELECT ranked.*, earlier.place AS previous_place,
    100 * (ranked.n_trips - earlier.n_trips) / earlier.n_trips AS growth_pct
FROM ranked
LEFT JOIN ranked earlier ON earlier.dropoff_zone = ranked.dropoff_zone
    AND earlier.dropoff_month = ranked.dropoff_month - 1
