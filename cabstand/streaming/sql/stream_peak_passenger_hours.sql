SELECT dropoff_day,
    row_number() OVER (
        PARTITION BY dropoff_day ORDER BY max_passenger_count DESC, dropoff_hour)::INTEGER AS place,
    dropoff_hour, max_passenger_count
FROM $peak_passenger_hours
