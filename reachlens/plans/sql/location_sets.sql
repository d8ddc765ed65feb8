-- Per device: distinct 4-decimal coordinates in Nodipur district during local hours 8-20, sorted and as text.
WITH cells AS (SELECT geohash FROM area_cells WHERE lower(trim(district)) = 'nodipur'),
pts AS (
  SELECT DISTINCT ifa, round(CAST(g.latitude AS DOUBLE), 4) AS lat, round(CAST(g.longitude AS DOUBLE), 4) AS lon
  FROM (SELECT ifa, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE substr(g.geohash, 1, 6) IN (SELECT geohash FROM cells)
    AND CAST(floor((epoch(g.last_seen) + 21600) / 3600) AS BIGINT) % 24 BETWEEN 8 AND 20
    AND NOT isnan(g.latitude) AND NOT isnan(g.longitude) AND NOT (g.latitude = 0 AND g.longitude = 0)
)
SELECT ifa, list({'lat': lat, 'lon': lon} ORDER BY lat, lon) AS points,
       '[' || string_agg(printf('%.4f,%.4f', lat, lon), ';' ORDER BY lat, lon) || ']' AS points_text
FROM pts GROUP BY ifa
