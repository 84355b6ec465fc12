SELECT locationid, borough, zone, service_zone, edition
FROM (FROM zones UNION ALL BY NAME FROM $zone_entries)
WHERE locationid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY locationid ORDER BY edition DESC NULLS LAST, line_id DESC) = 1
