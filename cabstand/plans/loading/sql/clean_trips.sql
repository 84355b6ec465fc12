SELECT $trip_columns, dropoff_month
FROM $clean
