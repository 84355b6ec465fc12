SELECT
    CASE grouping(dropoff_month, borough, zone)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total'
    END AS grain,
    dropoff_month, borough, zone, count(*) AS n_trips,
    sum(total_amount) AS sum_total_amount, sum(tip_amount) AS sum_tip_amount
FROM $clean
LEFT JOIN zones ON pulocationid = locationid
GROUP BY ROLLUP (dropoff_month, borough, zone)
HAVING count(*) > 0
