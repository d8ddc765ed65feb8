-- Typed POI rows with parseable coordinates, codes at four levels and the smallest taxonomy names.
WITH n AS (
  SELECT level_id, min(l1_name) l1_name, min(l2_name) l2_name, min(l3_name) l3_name, min(l4_name) l4_name
  FROM poi_taxonomy GROUP BY level_id
)
SELECT p.unique_id, trim(p.name) AS name, TRY_CAST(trim(p.latitude) AS DOUBLE) AS latitude,
       TRY_CAST(trim(p.longitude) AS DOUBLE) AS longitude, TRY_CAST(trim(p.radius) AS DOUBLE) AS radius, p.geohash9,
       substr(p.level_id, 1, 3) AS l1_code, substr(p.level_id, 1, 6) AS l2_code, substr(p.level_id, 1, 9) AS l3_code,
       substr(p.level_id, 1, 13) AS l4_code, n.l1_name, n.l2_name, n.l3_name, n.l4_name
FROM poi_master p LEFT JOIN n USING (level_id)
WHERE TRY_CAST(trim(p.latitude) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(p.longitude) AS DOUBLE) IS NOT NULL
