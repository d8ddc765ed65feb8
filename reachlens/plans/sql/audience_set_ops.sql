-- Membership of each device in the food-and-beverage (A) and retail (B) place audiences.
WITH h AS (
  SELECT h.dev_ifa AS ifa, p.level_id FROM geofence_hits h JOIN poi_master p ON p.unique_id = h.poi_id WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null'
)
SELECT ifa, bool_or(level_id LIKE 'FNB%') AS in_a, bool_or(level_id LIKE 'RET%') AS in_b
FROM h WHERE level_id LIKE 'FNB%' OR level_id LIKE 'RET%' GROUP BY ifa
