WITH cells AS (
    SELECT
        unnest(['vendorid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type'])
            AS column_name,
        unnest([vendorid, NULL, pulocationid, dolocationid, payment_type]) AS code,
        unnest([NULL, store_and_fwd_flag, NULL, NULL, NULL]) AS flag
    FROM trips
)
SELECT column_name,
    row_number() OVER (
        PARTITION BY column_name
        ORDER BY count(*) DESC, code NULLS LAST, flag NULLS LAST)::INTEGER AS place,
    coalesce(code::VARCHAR, flag) AS value_text,
    count(*) AS n_rows
FROM cells
GROUP BY column_name, code, flag
QUALIFY place <= 5
