WITH types AS (
    SELECT 'trips' AS table_name, column_name, column_type FROM (DESCRIBE trips)
    UNION ALL
    SELECT 'zones', column_name, column_type FROM (DESCRIBE zones)
), cells AS (
    -- UNPIVOT leaves nulls out.
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM trips) ON COLUMNS(*) INTO NAME column_name VALUE cell
    UNION ALL
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM zones) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT table_name, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
    END AS data_type,
    n_rows,
    n_rows - count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan') AS n_missing
FROM types
JOIN $table_row_counts USING (table_name)
LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name, column_type, n_rows
