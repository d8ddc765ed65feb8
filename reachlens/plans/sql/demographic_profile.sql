-- Reach of the geofence audience per predicted (age label, gender), keeping unknowns.
WITH aud AS (
  SELECT DISTINCT dev_ifa AS ifa FROM geofence_hits
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
)
SELECT d.age_label, d.gender, count(DISTINCT aud.ifa) AS reach
FROM aud LEFT JOIN (SELECT DISTINCT ifa, age_label, gender FROM demographics) d USING (ifa)
GROUP BY 1, 2
