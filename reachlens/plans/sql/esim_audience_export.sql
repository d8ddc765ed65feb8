-- eSIM-capable devices (Apple, not iPadOS/Android/TV, version 14 or later) per declared carrier.
WITH d AS (
  SELECT ifa, connection, device.major_os AS os FROM device_months
  WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND lower(trim(device.device_vendor)) = 'apple'
    AND NOT (lower(device.major_os) LIKE 'ipados%' OR lower(device.major_os) LIKE 'android%' OR lower(device.major_os) LIKE 'tv%')
    AND CAST(NULLIF(regexp_extract(device.major_os, '([0-9]+)(\.([0-9]+))?', 1), '') AS INTEGER) >= 14
)
SELECT DISTINCT lower(trim(c.req_carrier_name)) AS carrier, ifa
FROM (SELECT ifa, unnest(connection) AS c FROM d)
WHERE lower(trim(c.req_carrier_name)) NOT IN ('', 'null', 'unknown')
