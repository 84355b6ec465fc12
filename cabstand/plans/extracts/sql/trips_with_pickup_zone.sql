SELECT $trip_columns, zone AS pickup_zone, borough AS pickup_borough
FROM $clean
JOIN zones ON pulocationid = locationid
