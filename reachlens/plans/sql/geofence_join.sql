-- Device-days within a POI's radius with the smallest great-circle distance, by checking every
-- (daily gps point, POI) pair.
WITH pts AS (
  SELECT ifa, period, CAST(g.latitude AS DOUBLE) AS la, CAST(g.longitude AS DOUBLE) AS lo
  FROM (SELECT ifa, period, unnest(gps) AS g FROM device_days
        WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL AND NOT isnan(g.latitude) AND NOT isnan(g.longitude)
), poi AS (
  SELECT unique_id, TRY_CAST(trim(latitude) AS DOUBLE) AS pla, TRY_CAST(trim(longitude) AS DOUBLE) AS plo,
         TRY_CAST(trim(radius) AS DOUBLE) AS r
  FROM poi_master
), d AS (
  SELECT pts.ifa, pts.period, poi.unique_id, poi.r,
         2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(poi.pla - pts.la) / 2), 2)
           + cos(radians(pts.la)) * cos(radians(poi.pla)) * pow(sin(radians(poi.plo - pts.lo) / 2), 2)))) AS distance
  FROM pts, poi
  WHERE poi.pla IS NOT NULL AND poi.plo IS NOT NULL AND poi.r IS NOT NULL AND NOT isnan(poi.r) AND poi.r >= 0
)
SELECT ifa, period, unique_id, min(distance) AS distance FROM d WHERE distance <= r GROUP BY 1, 2, 3
