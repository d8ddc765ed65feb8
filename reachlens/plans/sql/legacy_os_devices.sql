-- Apple phones released 2017-2019 still on iOS 13.0 or earlier.
WITH d AS (
  SELECT ifa, device.major_os AS os,
         CASE WHEN regexp_full_match(substr(device.device_year_of_release, 1, 4), '[0-9]{4}')
              THEN CAST(substr(device.device_year_of_release, 1, 4) AS INTEGER) END AS yr
  FROM device_months WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND lower(trim(device.device_vendor)) = 'apple' AND lower(device.major_os) LIKE 'ios%'
), v AS (
  SELECT ifa, yr, CAST(NULLIF(regexp_extract(os, '([0-9]+)(\.([0-9]+))?', 1), '') AS INTEGER) AS ma,
         coalesce(CAST(NULLIF(regexp_extract(os, '([0-9]+)(\.([0-9]+))?', 3), '') AS INTEGER), 0) AS mi
  FROM d
)
SELECT DISTINCT ifa FROM v WHERE yr IN (2017, 2018, 2019) AND (ma < 13 OR (ma = 13 AND mi <= 0))
