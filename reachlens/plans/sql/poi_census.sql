-- POIs per taxonomy code at levels 1-4, named by the smallest taxonomy name of the code's POIs.
WITH lv AS (
  SELECT p.unique_id, l.level, substr(p.level_id, 1, [3, 6, 9, 13][l.level]) AS code, p.level_id
  FROM poi_master p, (SELECT unnest([1, 2, 3, 4]) AS level) l
), names AS (
  SELECT level_id, min(l1_name) n1, min(l2_name) n2, min(l3_name) n3, min(l4_name) n4
  FROM poi_taxonomy GROUP BY level_id
)
SELECT lv.level, lv.code,
       min(CASE lv.level WHEN 1 THEN n.n1 WHEN 2 THEN n.n2 WHEN 3 THEN n.n3 ELSE n.n4 END) AS name,
       count(DISTINCT lv.unique_id) AS pois
FROM lv LEFT JOIN names n USING (level_id)
GROUP BY lv.level, lv.code
