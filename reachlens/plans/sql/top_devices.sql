-- The 10 handset vendors (trimmed) of highest reach, ties by name.
WITH r AS (
  SELECT trim(device.device_vendor) AS value, count(DISTINCT ifa) AS reach FROM device_months
  WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND trim(device.device_vendor) <> '' AND lower(trim(device.device_vendor)) <> 'null'
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY reach DESC, value) AS INTEGER) AS rank, value, reach
FROM r ORDER BY reach DESC, value LIMIT 10
