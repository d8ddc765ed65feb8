-- Parsed name and version of each distinct OS text, with distinct valid devices.
SELECT device.major_os AS major_os,
       NULLIF(trim(regexp_extract(device.major_os, '^([^0-9]*)', 1)), '') AS os_name,
       CAST(NULLIF(regexp_extract(device.major_os, '([0-9]+)(\.([0-9]+))?', 1), '') AS INTEGER) AS major,
       CASE WHEN regexp_matches(device.major_os, '[0-9]')
            THEN coalesce(CAST(NULLIF(regexp_extract(device.major_os, '([0-9]+)(\.([0-9]+))?', 3), '') AS INTEGER), 0) END AS minor,
       count(DISTINCT CASE WHEN ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' THEN ifa END) AS reach
FROM device_months WHERE device.major_os IS NOT NULL GROUP BY 1, 2, 3, 4
