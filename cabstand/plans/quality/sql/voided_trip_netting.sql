SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    abs(total_amount) AS amount,
    count(*) FILTER (total_amount > 0) AS n_charges,
    count(*) FILTER (total_amount < 0) AS n_reversals,
    least(n_charges, n_reversals) AS n_cancelled
FROM trips
WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND isfinite(total_amount) AND total_amount <> 0
GROUP BY 1, 2, 3, 4, 5, 6
HAVING n_reversals > 0
