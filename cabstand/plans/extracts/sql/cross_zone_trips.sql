SELECT $trip_columns, origin.zone AS pickup_zone, destination.zone AS dropoff_zone
FROM $clean
JOIN zones origin ON pulocationid = origin.locationid
JOIN zones destination ON dolocationid = destination.locationid
WHERE origin.zone <> destination.zone
