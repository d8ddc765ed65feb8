-- App-category, life-stage and top-10-app profile of devices in Nodipur district at local hours 17-19.
WITH cells AS (SELECT geohash FROM area_cells WHERE lower(trim(district)) = 'nodipur'),
sel AS (
  SELECT DISTINCT ifa FROM (SELECT ifa, unnest(gps) AS g FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE substr(g.geohash, 1, 6) IN (SELECT geohash FROM cells)
    AND CAST(floor((epoch(g.last_seen) + 21600) / 3600) AS BIGINT) % 24 BETWEEN 17 AND 19
), b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_days WHERE ifa IN (SELECT ifa FROM sel))
  WHERE a.bundle IS NOT NULL
), c AS (
  SELECT DISTINCT m.bundle, l.app_l1_name, s.lifestage_name
  FROM app_master m LEFT JOIN app_levels l USING (app_level_id) LEFT JOIN app_lifestages s USING (app_lifestage_id)
), j AS (SELECT b.ifa, c.* FROM b JOIN c USING (bundle)),
lab AS (SELECT 'app_l1' AS section, app_l1_name AS label, ifa FROM j UNION ALL SELECT 'lifestage', lifestage_name, ifa FROM j),
top AS (SELECT bundle, count(*) AS reach FROM b GROUP BY bundle)
SELECT section, label, count(DISTINCT ifa) AS reach FROM lab WHERE label IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT * FROM (SELECT 'top_app', bundle, reach FROM top ORDER BY reach DESC, bundle LIMIT 10)
