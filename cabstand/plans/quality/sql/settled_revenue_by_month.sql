WITH charges AS (
    SELECT $trip_columns, dropoff_month, count(*) AS n,
        row_number() OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                pulocationid, dolocationid, total_amount) AS turn
    FROM $clean
    WHERE isfinite(total_amount)
    GROUP BY $trip_columns, dropoff_month
), reversals AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        -total_amount AS total_amount, count(*) AS n_reversals
    FROM (SELECT DISTINCT $trip_columns FROM trips WHERE total_amount < 0)
    GROUP BY ALL
)
SELECT dropoff_month, sum(n)::BIGINT AS n_trips, sum(n - 1)::BIGINT AS n_copies,
    count(*) FILTER (turn <= n_reversals) AS n_cancelled,
    sum(n * total_amount) AS reported_revenue,
    sum(if(turn <= n_reversals, 0, total_amount)) AS settled_revenue
FROM charges
LEFT JOIN reversals USING (
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount)
GROUP BY dropoff_month
