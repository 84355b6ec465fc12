SELECT 'max_tip_trips_in_zone' AS report, count(*) AS n_rows, sum(tip_amount) AS main_sum
FROM $max_tip_trips_in_zone
UNION ALL
SELECT 'max_toll_trips_per_month', count(*), sum(tolls_amount)
FROM $max_toll_trips_per_month
UNION ALL
SELECT 'cross_zone_window_averages', count(*), sum(avg_total_amount)
FROM $cross_zone_window_averages
UNION ALL
SELECT 'cross_zone_window_averages_local', count(*), sum(avg_total_amount)
FROM $cross_zone_window_averages_local
UNION ALL
SELECT 'peak_passenger_hours', count(*), sum(max_passenger_count)
FROM $peak_passenger_hours
UNION ALL
SELECT 'top_tip_weekdays', count(*), sum(avg_tip_pct)
FROM $top_tip_weekdays
