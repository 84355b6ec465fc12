WITH corrected AS (
    SELECT $trip_columns, file_month, issue_no
    FROM trip_reissues
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_month, vendorid)
), original AS (
    SELECT $trip_columns, file_month, issue_no
    FROM trips
    JOIN (SELECT DISTINCT file_month, vendorid, issue_no FROM corrected) AS issues (filed, vendor)
        ON file_month = filed AND vendorid IS NOT DISTINCT FROM vendor
), compared AS (
    SELECT *, 0 AS change FROM (FROM original INTERSECT ALL FROM corrected)
    UNION ALL
    SELECT *, -1 FROM (FROM original EXCEPT ALL FROM corrected)
    UNION ALL
    SELECT *, 1 FROM (FROM corrected EXCEPT ALL FROM original)
)
SELECT file_month, vendorid, issue_no,
    count(*) FILTER (change = 0) AS n_unchanged,
    count(*) FILTER (change < 0) AS n_removed,
    count(*) FILTER (change > 0) AS n_added,
    coalesce(sum(change * total_amount) FILTER (isfinite(total_amount)), 0) AS revenue_change
FROM compared
GROUP BY ALL
