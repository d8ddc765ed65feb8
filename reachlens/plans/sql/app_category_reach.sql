-- Distinct devices per app category at levels 1-3 (catalogued apps only).
WITH b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.bundle IS NOT NULL
), c AS (SELECT m.bundle, l.* FROM app_master m JOIN app_levels l USING (app_level_id)),
j AS (SELECT b.ifa, c.app_l1_name, c.app_l2_name, c.app_l3_name FROM b JOIN c USING (bundle))
SELECT 1 AS level, app_l1_name AS category, count(DISTINCT ifa) AS reach FROM j WHERE app_l1_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 2, app_l2_name, count(DISTINCT ifa) FROM j WHERE app_l2_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 3, app_l3_name, count(DISTINCT ifa) FROM j WHERE app_l3_name IS NOT NULL GROUP BY 2
