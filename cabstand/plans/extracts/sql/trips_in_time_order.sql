SELECT row_number() OVER so_far AS trip_no, tpep_dropoff_datetime, total_amount,
    sum(total_amount) OVER so_far AS running_total
FROM $clean
WINDOW so_far AS (ORDER BY tpep_dropoff_datetime, total_amount ROWS UNBOUNDED PRECEDING)
