SELECT tpep_dropoff_datetime, payment_type, fare_amount, tip_amount,
    tip_amount / nullif(fare_amount, 0) * 100 AS tip_pct
FROM $clean
