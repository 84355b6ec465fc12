SELECT *
FROM $month_weekday_tip_averages
QUALIFY row_number() OVER (
    PARTITION BY dropoff_month ORDER BY avg_tip_pct DESC NULLS LAST, dropoff_day) <= 5
