-- Devices with a gps cell (7 characters) equal to the cell of a retail POI.
SELECT DISTINCT s.ifa
FROM (SELECT ifa, unnest(gps) AS g FROM device_months
      WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null') s
JOIN poi_master p ON substr(s.g.geohash, 1, 7) = substr(p.geohash9, 1, 7)
WHERE p.level_id LIKE 'RET%' AND length(substr(p.geohash9, 1, 7)) = 7
