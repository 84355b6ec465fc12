SELECT file_month,
    year(tpep_dropoff_datetime)::INTEGER AS dropoff_year,
    month(tpep_dropoff_datetime)::INTEGER AS dropoff_month,
    date_diff('month', tpep_dropoff_datetime::DATE, file_month)::INTEGER AS months_late,
    count(*) AS n_rows
FROM trips
GROUP BY ALL
