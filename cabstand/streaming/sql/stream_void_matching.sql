WITH messages AS (
    SELECT DISTINCT * FROM trip_feed WHERE NOT withdrawn AND isfinite(total_amount)
)
SELECT charge.message_id AS charge_message_id, reversal.message_id AS reversal_message_id,
    tpep_dropoff_datetime, charge.total_amount AS amount
FROM messages charge
JOIN messages reversal
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)
WHERE charge.total_amount > 0 AND reversal.total_amount = -charge.total_amount
    AND reversal.sent_at
        BETWEEN charge.sent_at - INTERVAL 24 HOUR AND charge.sent_at + INTERVAL 24 HOUR
