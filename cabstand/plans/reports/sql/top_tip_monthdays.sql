WITH averages (dropoff_month, dropoff_day, avg_tip_pct) AS (
    SELECT dropoff_month, day(dropoff_date)::INTEGER, avg(tip_amount / nullif(fare_amount, 0) * 100)
    FROM $clean
    GROUP BY 1, 2
)
SELECT *
FROM averages
QUALIFY row_number() OVER (
    PARTITION BY dropoff_month ORDER BY avg_tip_pct DESC NULLS LAST, dropoff_day) <= 5
