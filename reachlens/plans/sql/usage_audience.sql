-- Devices with a row above 400 requests and some use of a Games app.
SELECT ifa FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND brq_count > 400
INTERSECT
SELECT ifa FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE a.bundle IN (SELECT m.bundle FROM app_master m JOIN app_levels l USING (app_level_id) WHERE l.app_l1_name = 'Games')
