SELECT 'trips' AS table_name, count(*) AS n_rows FROM trips
UNION ALL
SELECT 'zones', count(*) FROM zones
