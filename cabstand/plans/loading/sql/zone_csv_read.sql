SELECT edition, locationid, borough, zone, service_zone
FROM $zone_entries
