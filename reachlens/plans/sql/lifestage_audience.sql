-- Devices with an app whose life stage has status 'parent' and is not 'New parent'.
SELECT DISTINCT ifa FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE a.bundle IN (
  SELECT m.bundle FROM app_master m JOIN app_lifestages s USING (app_lifestage_id)
  WHERE s.lifestage_status = 'parent' AND s.lifestage_name <> 'New parent')
