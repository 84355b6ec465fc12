WITH cells AS (
    SELECT file_month,
        unnest(['tip_amount', 'tolls_amount', 'trip_distance',
            'total_amount', 'passenger_count', 'fare_amount']) AS column_name,
        unnest(list_transform(
            [tip_amount, tolls_amount, trip_distance, total_amount, passenger_count, fare_amount],
            lambda v: if(isfinite(v), v, NULL))) AS x
    FROM trips
)
SELECT file_month, column_name, count(x) AS n_values,
    count(*) FILTER (x < 0) AS n_negative, count(*) FILTER (x = 0) AS n_zero,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM cells
GROUP BY ALL
