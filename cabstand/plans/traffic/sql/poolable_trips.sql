WITH counted AS (
    SELECT pulocationid, dropoff_month,
        count(*) OVER (
            PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
        ) - 1 AS partners
    FROM $clean
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
)
SELECT pulocationid, dropoff_month, count(*) AS n_trips,
    count(*) FILTER (partners > 0) AS n_poolable, sum(partners)::BIGINT AS n_partners
FROM counted
GROUP BY ALL
