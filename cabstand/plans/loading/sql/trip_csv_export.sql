SELECT tpep_dropoff_datetime, origin.zone AS pickup_zone, destination.zone AS dropoff_zone,
    trip_distance, total_amount
FROM $clean
LEFT JOIN zones origin ON pulocationid = origin.locationid
LEFT JOIN zones destination ON dolocationid = destination.locationid
