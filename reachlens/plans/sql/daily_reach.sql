-- Distinct devices per day and stored platform from daily snapshots.
SELECT CAST(strptime(period, '%Y%m%d') AS DATE) AS day, device.platform AS platform, count(DISTINCT ifa) AS reach
FROM device_days WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' GROUP BY 1, 2
