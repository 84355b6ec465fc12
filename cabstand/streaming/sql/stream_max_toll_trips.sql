SELECT month(tpep_dropoff_datetime)::INTEGER AS dropoff_month, *
FROM $max_toll_trips_per_month
