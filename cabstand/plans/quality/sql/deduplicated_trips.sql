SELECT $trip_columns, count(*) AS n_copies, min(file_month) AS first_file_month
FROM trips
GROUP BY ALL
