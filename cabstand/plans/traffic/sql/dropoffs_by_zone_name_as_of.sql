WITH renames AS (
    SELECT * FROM $zone_entries
    WHERE locationid IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY edition, locationid)
)
SELECT month(tpep_dropoff_datetime)::INTEGER AS dropoff_month,
    if(edition IS NULL, zones.zone, renames.zone) AS dropoff_zone,
    count(*) AS n_trips
FROM trips
LEFT JOIN zones ON dolocationid = zones.locationid
ASOF LEFT JOIN renames ON dolocationid = renames.locationid
    AND tpep_dropoff_datetime::DATE >= edition
WHERE tpep_dropoff_datetime::DATE BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
GROUP BY ALL
