WITH cells AS (
    SELECT edition,
        unnest(['locationid', 'borough', 'zone', 'service_zone']) AS column_name,
        unnest([id_text, borough, zone, service_zone]) AS cell
    FROM (SELECT DISTINCT edition FROM zone_lines)
    LEFT JOIN $zone_entries USING (edition)
), tested AS (
    SELECT *,
        regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole,
        regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal
    FROM cells
)
SELECT edition, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (is_decimal) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(cell) AS n_values
FROM tested
GROUP BY edition, column_name
