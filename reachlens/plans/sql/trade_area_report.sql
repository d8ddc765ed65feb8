-- Visitors of each place by the thana they live in.
WITH e AS (
  SELECT DISTINCT ifa, g.last_seen AS seen, g.geohash AS geohash
  FROM (SELECT ifa, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
),
night AS (
  SELECT ifa, district, thana, count(*) AS n FROM e JOIN area_cells a ON a.geohash = substr(e.geohash, 1, 6)
  WHERE hour(seen + INTERVAL 6 HOUR) >= 20 OR hour(seen + INTERVAL 6 HOUR) < 6 GROUP BY ALL
),
home AS (SELECT ifa, district, thana FROM night QUALIFY row_number() OVER (PARTITION BY ifa ORDER BY n DESC, district, thana) = 1),
visitors AS (
  SELECT poi_id, district, thana, count(DISTINCT ifa) AS visitors
  FROM geofence_hits JOIN home ON dev_ifa = ifa WHERE poi_id IN (SELECT unique_id FROM poi_master) GROUP BY ALL
)
SELECT poi_id, district, thana, visitors, visitors / sum(visitors) OVER (PARTITION BY poi_id) AS share,
  100 * (sum(visitors) OVER (PARTITION BY poi_id ORDER BY visitors DESC, district, thana) - visitors) < 70 * sum(visitors) OVER (PARTITION BY poi_id) AS core
FROM visitors
