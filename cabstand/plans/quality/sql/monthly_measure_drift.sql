WITH cells AS (
    UNPIVOT (SELECT dropoff_month, trip_distance, fare_amount, tip_amount, total_amount FROM $clean)
    ON trip_distance, fare_amount, tip_amount, total_amount INTO NAME column_name VALUE x
), sides AS (
    SELECT column_name, dropoff_month, x, true AS is_new FROM cells
    UNION ALL
    SELECT column_name, dropoff_month + 1, x, false FROM cells
), shares AS (
    SELECT column_name, dropoff_month,
        count(*) FILTER (is_new) OVER both_months AS n_values,
        count(*) FILTER (NOT is_new) OVER both_months AS n_previous,
        count(*) FILTER (is_new) OVER (both_months ORDER BY x) AS new_so_far,
        count(*) FILTER (NOT is_new) OVER (both_months ORDER BY x) AS old_so_far
    FROM sides
    WHERE isfinite(x)
    WINDOW both_months AS (PARTITION BY column_name, dropoff_month)
)
SELECT column_name, dropoff_month, n_values, n_previous,
    max(abs(new_so_far / n_values - old_so_far / n_previous)) AS ks_distance
FROM shares
WHERE n_values > 0 AND n_previous > 0
GROUP BY ALL
