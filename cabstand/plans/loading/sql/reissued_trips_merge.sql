SELECT $trip_columns, file_month, issue_no
FROM (FROM trips UNION ALL BY NAME FROM trip_reissues)
QUALIFY rank() OVER (PARTITION BY file_month, vendorid ORDER BY issue_no DESC NULLS LAST) = 1
