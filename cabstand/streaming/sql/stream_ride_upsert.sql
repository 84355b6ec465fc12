SELECT ride_id, message_id, sent_at, $trip_columns
FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY sent_at DESC, message_id DESC) = 1
    AND NOT withdrawn
