SELECT $trip_columns
FROM $clean
WHERE tolls_amount <> 0
QUALIFY rank() OVER (PARTITION BY dropoff_month ORDER BY tolls_amount DESC) = 1
