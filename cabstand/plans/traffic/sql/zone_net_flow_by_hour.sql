WITH ends AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, -1 AS inflow FROM $clean
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, 1 FROM $clean
)
SELECT zone, hour(moment)::INTEGER AS hour_of_day,
    count(*) FILTER (inflow < 0) AS n_pickups,
    count(*) FILTER (inflow > 0) AS n_dropoffs,
    sum(inflow)::BIGINT AS net_inflow
FROM ends
JOIN zones USING (locationid)
WHERE zone IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
