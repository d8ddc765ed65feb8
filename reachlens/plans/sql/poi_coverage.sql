-- Busy 7-character cells (at least 5 devices), flagged when a POI lies in them.
WITH c AS (
  SELECT substr(g.geohash, 1, 7) AS cell, count(DISTINCT ifa) AS devices
  FROM (SELECT ifa, unnest(gps) AS g FROM device_months
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.geohash IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ifa) >= 5
)
SELECT cell, devices, cell IN (SELECT substr(geohash9, 1, 7) FROM poi_master WHERE geohash9 IS NOT NULL) AS catalogued
FROM c
