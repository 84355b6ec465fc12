WITH pooled AS (
    SELECT $trip_columns, if(issue_no IS NULL, 2, 1) AS source_no FROM $reissued_trips_merge
    UNION ALL
    SELECT $trip_columns, 3 FROM $trip_csv_ingest WHERE status = 'ok'
    UNION ALL
    SELECT $trip_columns, 4 FROM $stream_ride_upsert
)
SELECT $trip_columns, ['reissue', 'file', 'csv', 'feed'][min(source_no)] AS source,
    count(*) AS n_copies
FROM pooled t
WHERE tpep_dropoff_datetime >= TIMESTAMP '2022-01-01'
    AND tpep_dropoff_datetime < TIMESTAMP '2022-07-01'
    AND tip_amount >= 0 AND tolls_amount >= 0 AND trip_distance >= 0
    AND total_amount >= 0 AND passenger_count >= 0 AND fare_amount >= 0
    AND NOT EXISTS (
        FROM pooled r
        WHERE r.total_amount < 0 AND isfinite(r.total_amount) AND r.total_amount = -t.total_amount
            AND r.vendorid = t.vendorid
            AND r.tpep_pickup_datetime = t.tpep_pickup_datetime
            AND r.tpep_dropoff_datetime = t.tpep_dropoff_datetime
            AND r.pulocationid = t.pulocationid AND r.dolocationid = t.dolocationid
    )
GROUP BY $trip_columns
