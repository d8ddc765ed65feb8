-- One row per gps and maxmind element of every snapshot row.
SELECT ifa, period, 'gps' AS source, g.geohash, CAST(g.latitude AS DOUBLE), CAST(g.longitude AS DOUBLE), g.city,
       g.state_name, g.brq_count, g.first_seen, g.last_seen
FROM (SELECT ifa, period, unnest(gps) AS g FROM device_months)
UNION ALL
SELECT ifa, period, 'maxmind', g.geohash, CAST(g.latitude AS DOUBLE), CAST(g.longitude AS DOUBLE), g.city,
       g.state_name, g.brq_count, g.first_seen, g.last_seen
FROM (SELECT ifa, period, unnest(maxmind) AS g FROM device_months)
