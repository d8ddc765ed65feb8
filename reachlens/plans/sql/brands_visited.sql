-- Per device, distinct automotive brands whose stores it visited.
WITH names AS (SELECT level_id, min(l4_name) AS brand FROM poi_taxonomy GROUP BY level_id)
SELECT h.dev_ifa AS ifa, count(DISTINCT n.brand) AS brands
FROM geofence_hits h JOIN poi_master p ON p.unique_id = h.poi_id JOIN names n ON n.level_id = p.level_id
WHERE p.level_id LIKE 'AUT%' AND n.brand IS NOT NULL
  AND h.dev_ifa IS NOT NULL AND length(h.dev_ifa) > 0 AND lower(h.dev_ifa) <> 'null'
GROUP BY h.dev_ifa
