SELECT year(tpep_dropoff_datetime)::INTEGER AS dropoff_year, count(*) AS n_rows
FROM trips
GROUP BY 1
ORDER BY 1 NULLS LAST
