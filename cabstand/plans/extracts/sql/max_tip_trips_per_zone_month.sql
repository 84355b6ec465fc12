SELECT dropoff_month, zone AS dropoff_zone, $trip_columns
FROM $clean
JOIN zones ON dolocationid = locationid
WHERE zone IS NOT NULL
QUALIFY rank() OVER (PARTITION BY dropoff_month, zone ORDER BY tip_amount DESC) = 1
