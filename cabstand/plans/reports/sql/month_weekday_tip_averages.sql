SELECT dropoff_month, dropoff_day, avg(tip_amount / nullif(fare_amount, 0) * 100) AS avg_tip_pct
FROM $clean
GROUP BY ALL
