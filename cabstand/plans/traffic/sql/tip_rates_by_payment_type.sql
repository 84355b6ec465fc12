SELECT borough, payment_type, count(*) AS n_trips,
    avg((tip_amount > 0)::INTEGER) AS tipped_share,
    avg(tip_amount / fare_amount * 100) AS avg_tip_pct,
    sum(tip_amount) / sum(fare_amount) * 100 AS pooled_tip_pct
FROM $clean
LEFT JOIN zones ON pulocationid = locationid
WHERE isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0
GROUP BY ALL
