WITH ends AS (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, file_month FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, file_month FROM trips
)
SELECT trip_end, locationid, count(*) AS n_trips,
    min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM ends
WHERE NOT EXISTS (FROM zones WHERE zones.locationid = ends.locationid)
GROUP BY ALL
