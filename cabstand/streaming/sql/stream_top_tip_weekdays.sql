SELECT dropoff_month,
    row_number() OVER (
        PARTITION BY dropoff_month
        ORDER BY avg_tip_pct DESC NULLS LAST, dropoff_day)::INTEGER AS place,
    dropoff_day, avg_tip_pct
FROM $top_tip_weekdays
