WITH arrivals AS (
    SELECT dolocationid, tpep_dropoff_datetime AS moment,
        moment > lag(moment) OVER (PARTITION BY dolocationid ORDER BY moment) + INTERVAL 600 SECOND
            AS after_gap
    FROM $clean
    WHERE dolocationid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY dolocationid ORDER BY moment) AS spell
    FROM arrivals
)
SELECT dolocationid, min(moment) AS first_dropoff, max(moment) AS last_dropoff, count(*) AS n_trips
FROM numbered
GROUP BY dolocationid, spell
HAVING count(*) >= 3
