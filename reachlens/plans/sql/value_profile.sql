-- Reach of each stored value of four handset and user fields.
WITH v AS (SELECT * FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null')
SELECT 'device.device_vendor' AS field, device.device_vendor AS value, count(DISTINCT ifa) AS reach FROM v GROUP BY 2
UNION ALL SELECT 'device.platform', device.platform, count(DISTINCT ifa) FROM v GROUP BY 2
UNION ALL SELECT 'device.device_category', device.device_category, count(DISTINCT ifa) FROM v GROUP BY 2
UNION ALL SELECT 'user.gender', "user".gender, count(DISTINCT ifa) FROM v GROUP BY 2
