WITH visits AS (
    SELECT DISTINCT dev_ifa AS ifa, left(level_id, 3) AS kind
    FROM geofence_hits h JOIN poi_master p ON h.poi_id = p.unique_id
    WHERE left(level_id, 3) IN ('APT', 'HTL') AND dev_ifa <> '' AND lower(dev_ifa) <> 'null'),
apps AS (
    SELECT DISTINCT ifa, l.* EXCLUDE (app_level_id)
    FROM (SELECT DISTINCT ifa, unnest(app).bundle AS bundle FROM device_months) d
    JOIN app_master m ON m.bundle = d.bundle JOIN app_levels l ON l.app_level_id = m.app_level_id),
nights AS (
    SELECT d.ifa, c.district, row_number() OVER (PARTITION BY d.ifa ORDER BY count(*) DESC, c.district) AS r
    FROM (SELECT ifa, unnest(gps) AS e FROM device_days) d JOIN area_cells c ON c.geohash = left(d.e.geohash, 6)
    WHERE hour(d.e.last_seen::TIMESTAMP + INTERVAL 6 HOUR) >= 20 OR hour(d.e.last_seen::TIMESTAMP + INTERVAL 6 HOUR) < 6
    GROUP BY d.ifa, c.district),
labels AS (
    SELECT ifa, 'app_l1' AS section, app_l1_name AS label FROM apps UNION SELECT ifa, 'app_l2', app_l2_name FROM apps
    UNION SELECT ifa, 'app_l3', app_l3_name FROM apps UNION SELECT ifa, 'home_district', district FROM nights WHERE r = 1),
shares AS (
    SELECT section, label, count(*) FILTER (kind = 'APT') / (SELECT count(*) FROM visits WHERE kind = 'APT') AS seed_share,
           count(*) FILTER (kind = 'HTL') / (SELECT count(*) FROM visits WHERE kind = 'HTL') AS candidate_share
    FROM labels JOIN visits USING (ifa) WHERE label IS NOT NULL GROUP BY section, label)
SELECT *, avg((candidate_share > 0)::INT) OVER (PARTITION BY section) FROM shares WHERE seed_share > 0
