SELECT *
FROM $weekday_hour_max_passengers
QUALIFY row_number() OVER (
    PARTITION BY dropoff_day ORDER BY max_passenger_count DESC, dropoff_hour) <= 3
