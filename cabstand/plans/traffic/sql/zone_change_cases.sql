SELECT dropoff_month,
    CASE
        WHEN origin.locationid IS NULL OR destination.locationid IS NULL THEN 'unknown_id'
        WHEN pulocationid = dolocationid THEN 'same_id'
        WHEN origin.zone = destination.zone THEN 'same_name'
        WHEN origin.zone <> destination.zone THEN 'different_name'
        WHEN coalesce(origin.zone, destination.zone) IS NULL THEN 'both_names_null'
        ELSE 'one_name_null'
    END AS zone_case,
    count(*) AS n_trips,
    avg(total_amount) AS avg_total_amount
FROM $clean
LEFT JOIN zones origin ON pulocationid = origin.locationid
LEFT JOIN zones destination ON dolocationid = destination.locationid
GROUP BY ALL
