WITH records AS (
    SELECT list_value(UNPACK(COLUMNS(* EXCLUDE file_month)::VARCHAR)) AS cells FROM trips
), counted AS (
    SELECT
        list_filter(string_split('$trip_columns', ', '), lambda x, i: cells[i] IS NULL) AS lacking,
        count(*) AS n_rows
    FROM records
    GROUP BY 1
)
SELECT coalesce(array_to_string(lacking, ','), '') AS null_columns,
    len(lacking)::INTEGER AS n_columns, n_rows, n_rows / sum(n_rows) OVER () AS row_share
FROM counted
