WITH counts AS (
    SELECT pulocationid, dropoff_date, count(*) AS n
    FROM $clean
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT pulocationid, DATE '2022-01-01' + unnest(range(181))::INTEGER AS dropoff_date
    FROM (SELECT DISTINCT pulocationid FROM counts)
)
SELECT pulocationid, dropoff_date, coalesce(n, 0) AS n_trips,
    avg(n_trips) OVER (by_date ROWS 6 PRECEDING) AS avg_7_days,
    n_trips - lag(n_trips, 7) OVER by_date AS week_change
FROM calendar
LEFT JOIN counts USING (pulocationid, dropoff_date)
WINDOW by_date AS (PARTITION BY pulocationid ORDER BY dropoff_date)
