-- Devices using at least 3 distinct catalogued bundles.
SELECT ifa, count(DISTINCT a.bundle) AS apps FROM (SELECT ifa, unnest(app) AS a FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
WHERE a.bundle IN (SELECT bundle FROM app_master)
GROUP BY ifa HAVING count(DISTINCT a.bundle) >= 3
