-- App-category (levels 1-3), life-stage and top-10-app profile of the geofence audience.
WITH aud AS (SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'),
b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IN (SELECT ifa FROM aud))
  WHERE a.bundle IS NOT NULL
), c AS (
  SELECT DISTINCT m.bundle, l.app_l1_name, l.app_l2_name, l.app_l3_name, s.lifestage_name
  FROM app_master m LEFT JOIN app_levels l USING (app_level_id) LEFT JOIN app_lifestages s USING (app_lifestage_id)
), j AS (SELECT b.ifa, c.* FROM b JOIN c USING (bundle)),
lab AS (
  SELECT 'app_l1' AS section, app_l1_name AS label, ifa FROM j UNION ALL
  SELECT 'app_l2', app_l2_name, ifa FROM j UNION ALL
  SELECT 'app_l3', app_l3_name, ifa FROM j UNION ALL
  SELECT 'lifestage', lifestage_name, ifa FROM j
), top AS (SELECT bundle, count(*) AS reach FROM b GROUP BY bundle)
SELECT section, label, count(DISTINCT ifa) AS reach, CAST(NULL AS INTEGER) AS rank
FROM lab WHERE label IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT * FROM (SELECT 'top_app', bundle, reach, CAST(row_number() OVER (ORDER BY reach DESC, bundle) AS INTEGER)
               FROM top ORDER BY reach DESC, bundle LIMIT 10)
