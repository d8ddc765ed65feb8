-- Geofence audience members whose handset costs at least 650.
SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits
WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
  AND dev_ifa IN (SELECT ifa FROM device_prices WHERE price >= 650)
