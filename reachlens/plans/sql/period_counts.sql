-- Rows and distinct valid devices per monthly snapshot.
SELECT period, count(*) AS row_count, count(DISTINCT CASE WHEN ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' THEN ifa END) AS devices
FROM device_months GROUP BY period
