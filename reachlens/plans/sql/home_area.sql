-- Devices per home district: most night-time (local 20-06) daily gps sightings, ties to the first name.
WITH s AS (
  SELECT s.ifa, a.district, count(*) AS n
  FROM (SELECT ifa, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null') s
  JOIN area_cells a ON a.geohash = substr(s.g.geohash, 1, 6)
  WHERE CAST(floor((epoch(s.g.last_seen) + 21600) / 3600) AS BIGINT) % 24 >= 20
     OR CAST(floor((epoch(s.g.last_seen) + 21600) / 3600) AS BIGINT) % 24 <= 5
  GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY ifa ORDER BY n DESC, district) AS k FROM s)
SELECT district, count(*) AS devices FROM r WHERE k = 1 GROUP BY district
