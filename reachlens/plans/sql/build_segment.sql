-- Food-and-beverage visitors of high affluence who are female or 25-34, without a handset under 250.
WITH place AS (
  SELECT DISTINCT h.dev_ifa AS ifa FROM geofence_hits h JOIN poi_master p ON p.unique_id = h.poi_id
  WHERE dev_ifa IS NOT NULL AND length(dev_ifa) > 0 AND lower(dev_ifa) <> 'null' AND p.level_id LIKE 'FNB%'
), aff AS (
  SELECT DISTINCT ifa FROM device_affluence WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND lower(trim(final_affluence)) IN ('high', 'ultra high')
), anyof AS (
  SELECT ifa FROM demographics WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND (gender = 'F' OR age_label = '25-34')
), cheap AS (SELECT ifa FROM device_prices WHERE price < 250)
SELECT ifa FROM place WHERE ifa IN (SELECT ifa FROM aff) AND ifa IN (SELECT ifa FROM anyof)
  AND ifa NOT IN (SELECT ifa FROM cheap WHERE ifa IS NOT NULL)
