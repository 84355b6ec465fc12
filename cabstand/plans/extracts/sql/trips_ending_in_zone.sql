SELECT $trip_columns
FROM $clean
WHERE dolocationid IN (SELECT locationid FROM zones WHERE zone = 'Battery Park')
