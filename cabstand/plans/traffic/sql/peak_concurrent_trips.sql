WITH changes AS (
    -- The third event changes nothing; it only makes midnight an instant to look at.
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime, dropoff_date::TIMESTAMP]) AS moment,
        unnest([1, -1, 0]) AS change
    FROM $clean
    WHERE duration > 0 AND duration <= 6 * 3600
), levels AS (
    SELECT moment, (sum(sum(change)) OVER (ORDER BY moment))::BIGINT AS under_way
    FROM changes
    GROUP BY moment
)
SELECT moment::DATE AS calendar_date, max(under_way) AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY 1
