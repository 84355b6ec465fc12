SELECT count(*) AS n_rows
FROM trips
WHERE coalesce(passenger_count, ratecodeid, congestion_surcharge, airport_fee) IS NULL
    AND store_and_fwd_flag IS NULL
