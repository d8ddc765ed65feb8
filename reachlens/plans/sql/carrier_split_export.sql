-- Distinct (carrier, device) of geofence hits; missing carriers become 'unknown'.
SELECT DISTINCT CASE WHEN lower(trim(dev_carrier)) IN ('', 'null') OR dev_carrier IS NULL THEN 'unknown'
                     ELSE lower(trim(dev_carrier)) END AS carrier, dev_ifa AS ifa
FROM geofence_hits WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
