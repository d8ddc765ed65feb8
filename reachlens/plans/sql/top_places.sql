-- Top 5 food-and-beverage brands (level-4 names) by distinct visitors from geofence hits.
WITH names AS (SELECT level_id, min(l4_name) AS label FROM poi_taxonomy GROUP BY level_id),
r AS (
  SELECT n.label, count(DISTINCT h.dev_ifa) AS reach
  FROM geofence_hits h JOIN poi_master p ON p.unique_id = h.poi_id JOIN names n ON n.level_id = p.level_id
  WHERE p.level_id LIKE 'FNB%' AND n.label IS NOT NULL
    AND h.dev_ifa IS NOT NULL AND length(h.dev_ifa) > 0 AND lower(h.dev_ifa) <> 'null'
  GROUP BY n.label
)
SELECT CAST(row_number() OVER (ORDER BY reach DESC, label) AS INTEGER) AS rank, label, reach
FROM r ORDER BY reach DESC, label LIMIT 5
