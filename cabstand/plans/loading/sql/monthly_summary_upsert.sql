SELECT dropoff_date, dolocationid, count(*) AS n_trips, sum(trip_distance) AS sum_trip_distance,
    sum(total_amount) AS sum_total_amount, max(tip_amount) AS max_tip_amount
FROM $clean
GROUP BY ALL
