-- Devices that left Tarang, described by every value they show in any month.
WITH m AS (SELECT * FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null'),
e AS (
  SELECT ifa, period, lower(trim(c.req_carrier_name)) AS carrier
  FROM (SELECT ifa, period, unnest(connection) AS c FROM m)
  WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
),
aud AS (
  SELECT ifa FROM e GROUP BY ifa
  HAVING bool_or(period IN ('202401', '202402') AND carrier = 'tarang')
     AND bool_or(period IN ('202405', '202406') AND carrier <> 'tarang')
     AND NOT bool_or(period IN ('202405', '202406') AND carrier = 'tarang')
),
rows_ AS (SELECT m.* FROM m JOIN aud USING (ifa)),
apps AS (SELECT DISTINCT ifa, a.bundle AS bundle FROM (SELECT ifa, unnest(app) AS a FROM rows_)),
cells AS (SELECT DISTINCT ifa, substr(g.geohash, 1, 6) AS cell FROM (SELECT ifa, unnest(gps) AS g FROM rows_)),
facts AS (
  SELECT ifa, 'vendor' AS section, device.device_vendor AS value FROM rows_
  UNION ALL SELECT ifa, 'handset', device.device_name FROM rows_
  UNION ALL SELECT ifa, 'app', bundle FROM apps
  UNION ALL SELECT ifa, 'app_l1', app_l1_name FROM apps JOIN app_master USING (bundle) JOIN app_levels USING (app_level_id)
  UNION ALL SELECT ifa, 'lifestage', lifestage_name FROM apps JOIN app_master USING (bundle) JOIN app_lifestages USING (app_lifestage_id)
  UNION ALL SELECT ifa, 'district', district FROM cells JOIN area_cells ON geohash = cell
  UNION ALL SELECT ifa, 'age', age_label FROM demographics JOIN aud USING (ifa)
  UNION ALL SELECT ifa, 'gender', gender FROM demographics JOIN aud USING (ifa)
  UNION ALL SELECT ifa, 'affluence', lower(final_affluence) FROM device_affluence JOIN aud USING (ifa)
)
SELECT section, value, count(DISTINCT ifa) AS reach FROM facts WHERE value IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'size', NULL, count(*) FROM aud
