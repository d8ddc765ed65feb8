-- Ids with jumps of 50 km or more at over 1000 km/h, and robots.
WITH v AS (SELECT * FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null'),
s AS (
  SELECT DISTINCT ifa, epoch_us(g.last_seen) / 3.6e9 AS h, g.latitude::DOUBLE AS lat, g.longitude::DOUBLE AS lon
  FROM (SELECT ifa, unnest(gps) AS g FROM v)
  WHERE g.last_seen IS NOT NULL AND g.latitude IS NOT NULL AND g.longitude IS NOT NULL
    AND NOT isnan(g.latitude) AND NOT isnan(g.longitude) AND (g.latitude <> 0 OR g.longitude <> 0)
),
p AS (SELECT *, lag(h) OVER w AS h0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM s WINDOW w AS (PARTITION BY ifa ORDER BY h, lat, lon)),
d AS (
  SELECT ifa, h - h0 AS hours, 2 * 6371.0088 * asin(least(1, sqrt(
    sin(radians(lat - lat0) / 2) ** 2 + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))) AS km
  FROM p WHERE h0 IS NOT NULL
),
j AS (SELECT ifa, count(*) AS n FROM d WHERE km >= 50 AND km > 1000 * hours GROUP BY ifa),
r AS (SELECT ifa, coalesce(bool_or(lower(trim(device.device_category)) = 'robot'), false) AS robot FROM v GROUP BY ifa)
SELECT ifa, coalesce(n, 0) AS jumps, robot FROM r LEFT JOIN j USING (ifa) WHERE robot OR n > 0
