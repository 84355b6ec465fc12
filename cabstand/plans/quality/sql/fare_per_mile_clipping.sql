WITH RECURSIVE kept (dropoff_month, pass, rate) AS (
    SELECT dropoff_month, 0, fare_amount / trip_distance
    FROM $clean
    WHERE isfinite(fare_amount) AND fare_amount > 0
        AND isfinite(trip_distance) AND trip_distance > 0
    UNION ALL
    SELECT dropoff_month, pass + 1, rate
    FROM (
        SELECT *, abs(rate - avg(rate) OVER peers) > 3 * stddev_pop(rate) OVER peers
            AND min(rate) OVER peers < max(rate) OVER peers AS is_outlier
        FROM kept
        WINDOW peers AS (PARTITION BY dropoff_month)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY dropoff_month) AND NOT is_outlier
)
SELECT dropoff_month, max(count(*)) OVER passes AS n_trips, count(*) AS n_kept, pass AS n_rounds,
    avg(rate) AS mean_fare_per_mile, stddev_pop(rate) AS stddev_fare_per_mile
FROM kept
GROUP BY dropoff_month, pass
WINDOW passes AS (PARTITION BY dropoff_month)
QUALIFY pass = max(pass) OVER passes
