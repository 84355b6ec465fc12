SELECT file_month, count(*) AS n_rows,
    count(*) FILTER (list_count(list_value(UNPACK(COLUMNS(* EXCLUDE file_month)::VARCHAR))) = 19)
        AS n_complete,
    min(tpep_dropoff_datetime) AS first_dropoff,
    max(tpep_dropoff_datetime) AS last_dropoff
FROM trips
GROUP BY file_month
