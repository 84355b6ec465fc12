WITH fares AS (
    SELECT pulocationid, dolocationid, tpep_dropoff_datetime, fare_amount
    FROM $clean
    WHERE isfinite(fare_amount)
), quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1_fare,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3_fare
    FROM fares
    GROUP BY 1, 2
    HAVING count(*) >= 10
)
SELECT *
FROM fares
JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare_amount > q3_fare + 1.5 * (q3_fare - q1_fare)
    OR fare_amount < q1_fare - 1.5 * (q3_fare - q1_fare)
