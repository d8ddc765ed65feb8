-- Distinct trimmed app names in level-1 category Shopping, with their reach.
SELECT trim(a.asn) AS asn, count(DISTINCT ifa) AS reach FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE a.bundle IN (SELECT m.bundle FROM app_master m JOIN app_levels l USING (app_level_id) WHERE l.app_l1_name = 'Shopping')
  AND trim(a.asn) <> ''
GROUP BY 1
