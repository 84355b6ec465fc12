SELECT origin.zone AS pickup_zone, destination.zone AS dropoff_zone, count(*) AS n_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY origin.zone) AS origin_share,
    avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM $clean
JOIN zones origin ON pulocationid = origin.locationid
JOIN zones destination ON dolocationid = destination.locationid
WHERE origin.zone IS NOT NULL AND destination.zone IS NOT NULL
GROUP BY 1, 2
