SELECT 'rows' AS section, table_name AS item, n_rows FROM $table_row_counts
UNION ALL
SELECT 'missing', column_name, n_missing FROM $missing_value_profile
WHERE table_name = 'trips' AND data_type NOT IN ('timestamp_ntz', 'date')
UNION ALL
SELECT 'all_null', 'trips', n_rows FROM $incomplete_trip_count
UNION ALL
SELECT 'negative', column_name, n_negative FROM $negative_value_profile
UNION ALL
SELECT 'clean', 'trips', n_kept FROM $overall_cleaning_yield
UNION ALL
SELECT 'year', dropoff_year::VARCHAR, n_rows FROM $dropoff_year_counts
UNION ALL
SELECT 'month', dropoff_month::VARCHAR, n_rows FROM $dropoff_month_counts
UNION ALL
(SELECT 'zone_name', zone, count(*) FROM zones GROUP BY zone ORDER BY 3 DESC, 2 NULLS LAST LIMIT 5)
