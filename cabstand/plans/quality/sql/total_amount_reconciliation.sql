WITH checked AS (
    SELECT file_month, vendorid,
        [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, airport_fee, 0] AS charges,
        total_amount - list_sum(charges) AS gap
    FROM trips
    WHERE isfinite(total_amount) AND list_bool_and(list_transform(charges, lambda x: isfinite(x)))
)
SELECT file_month, vendorid, count(*) AS n_checked,
    count(*) FILTER (gap > 0.005) AS n_over,
    count(*) FILTER (gap < -0.005) AS n_under,
    coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS sum_abs_gap
FROM checked
GROUP BY ALL
