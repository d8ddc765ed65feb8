-- Distinct devices per (life-stage type, name) and per type (name NULL).
WITH b AS (
  SELECT DISTINCT ifa, a.bundle FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
  WHERE a.bundle IS NOT NULL
), j AS (
  SELECT b.ifa, s.lifestage_type, s.lifestage_name
  FROM b JOIN app_master m USING (bundle) JOIN app_lifestages s USING (app_lifestage_id)
)
SELECT lifestage_type, lifestage_name, count(DISTINCT ifa) AS reach FROM j GROUP BY 1, 2
UNION ALL SELECT lifestage_type, NULL, count(DISTINCT ifa) FROM j GROUP BY 1
