SELECT dropoff_day, dropoff_hour, max(passenger_count) AS max_passenger_count
FROM $clean
GROUP BY ALL
