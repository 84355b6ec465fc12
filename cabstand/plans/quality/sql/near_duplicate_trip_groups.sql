WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY pickup, dropoff) AS id, *
    FROM (
        SELECT vendorid, pulocationid, dolocationid, total_amount,
            tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, count(*) AS n
        FROM trips
        WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
            AND pickup IS NOT NULL AND dropoff IS NOT NULL AND isfinite(total_amount)
        GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there
    FROM points a
    JOIN points b USING (vendorid, pulocationid, dolocationid, total_amount)
    WHERE abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 10000000
        AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 10000000
), reached (origin, id) AS (
    SELECT id, id FROM points
    UNION
    SELECT origin, there FROM reached JOIN links ON id = here WHERE there > origin
)
SELECT vendorid, pulocationid, dolocationid, total_amount,
    min(pickup) AS tpep_pickup_datetime, arg_min(dropoff, id) AS tpep_dropoff_datetime,
    sum(n)::BIGINT AS n_rows, max(pickup) AS last_pickup
FROM points
JOIN (SELECT id, min(origin) AS leader FROM reached GROUP BY id) USING (id)
GROUP BY vendorid, pulocationid, dolocationid, total_amount, leader
HAVING n_rows > 1
