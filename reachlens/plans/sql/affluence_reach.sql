-- Reach of the geofence audience per affluence tier in any month, zero-filled.
WITH aud AS (
  SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
), tiers AS (SELECT unnest(['Low', 'Mid', 'High', 'Ultra High']) AS tier),
a AS (SELECT DISTINCT ifa, lower(trim(final_affluence)) AS t FROM device_affluence)
SELECT tiers.tier, count(DISTINCT a.ifa) FILTER (WHERE a.ifa IN (SELECT ifa FROM aud)) AS reach
FROM tiers LEFT JOIN a ON a.t = lower(tiers.tier) GROUP BY tiers.tier
