-- Devices whose handset was released fewer than 4 years before 2024.
SELECT DISTINCT ifa FROM device_months
WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND regexp_full_match(substr(device.device_year_of_release, 1, 4), '[0-9]{4}')
  AND 2024 - CAST(substr(device.device_year_of_release, 1, 4) AS INTEGER) < 4
