SELECT (SELECT count(*) FROM trips) AS n_rows, count(*) AS n_kept
FROM $clean
