WITH visits AS (
    SELECT DISTINCT h.dev_ifa AS ifa, x.l4_name AS brand
    FROM geofence_hits h JOIN poi_master p ON h.poi_id = p.unique_id JOIN poi_taxonomy x ON x.level_id = p.level_id
    WHERE x.l4_name IS NOT NULL AND h.dev_ifa <> '' AND lower(h.dev_ifa) <> 'null'),
reach AS (SELECT brand, count(*) AS n FROM visits GROUP BY brand)
SELECT a.brand, b.brand, any_value(ra.n), any_value(rb.n), count(*),
       count(*)::DOUBLE * (SELECT count(DISTINCT ifa) FROM visits) / (any_value(ra.n)::DOUBLE * any_value(rb.n))
FROM visits a JOIN visits b ON a.ifa = b.ifa AND a.brand < b.brand
JOIN reach ra ON ra.brand = a.brand JOIN reach rb ON rb.brand = b.brand
GROUP BY a.brand, b.brand
