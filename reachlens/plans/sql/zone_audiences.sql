-- Devices per named zone of thanas (central, outer, and every thana of the port district).
WITH zt AS (
  SELECT 'central' AS zone, 'Nodipur Thana ' || i AS thana FROM range(1, 4) t(i)
  UNION ALL SELECT 'outer', 'Nodipur Thana ' || i FROM range(4, 10) t(i)
), zc AS (
  SELECT DISTINCT zt.zone, a.geohash AS cell FROM area_cells a JOIN zt USING (thana)
  UNION SELECT 'port', geohash FROM area_cells WHERE district = 'Shalbari'
)
SELECT DISTINCT zc.zone, s.ifa
FROM (SELECT ifa, unnest(gps) AS g FROM device_months
      WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null') s
JOIN zc ON zc.cell = substr(s.g.geohash, 1, 6)
