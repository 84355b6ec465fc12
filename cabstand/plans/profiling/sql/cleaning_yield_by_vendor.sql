WITH judged AS (
    SELECT file_month, vendorid,
        [tip_amount, tolls_amount, trip_distance, total_amount, passenger_count, fare_amount]
            AS six,
        CASE
            WHEN tpep_dropoff_datetime IS NULL
                OR tpep_dropoff_datetime::DATE NOT BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
                THEN 'period'
            WHEN list_count(six) < 6 THEN 'null'
            WHEN list_min(six) < 0 THEN 'negative'
            ELSE 'kept'
        END AS fate
    FROM trips
)
SELECT file_month, vendorid, count(*) AS n_rows,
    count(*) FILTER (fate = 'period') AS n_out_of_period,
    count(*) FILTER (fate = 'null') AS n_null_measure,
    count(*) FILTER (fate = 'negative') AS n_negative_measure,
    count(*) FILTER (fate = 'kept') AS n_kept,
    n_kept / n_rows AS kept_share
FROM judged
GROUP BY file_month, vendorid
