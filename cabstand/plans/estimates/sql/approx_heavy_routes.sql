SELECT pulocationid, dolocationid, count(*) AS est_trips
FROM $clean
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
