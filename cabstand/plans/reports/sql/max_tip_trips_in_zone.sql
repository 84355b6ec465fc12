SELECT $trip_columns
FROM $clean
WHERE dropoff_month = 3
    AND dolocationid IN (SELECT locationid FROM zones WHERE zone = 'Battery Park')
QUALIFY rank() OVER (ORDER BY tip_amount DESC) = 1
