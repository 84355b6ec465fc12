WITH ends AS (
    SELECT pulocationid AS locationid, 'from' AS direction, * FROM $clean
    UNION ALL
    SELECT dolocationid, 'to', * FROM $clean
)
SELECT locationid, direction, dropoff_month, zone, count(*) AS n_trips,
    avg(total_amount) AS avg_total_amount, avg((tolls_amount <> 0)::INTEGER) AS tolled_share
FROM ends
JOIN zones USING (locationid)
WHERE service_zone = 'Airfield'
GROUP BY ALL
