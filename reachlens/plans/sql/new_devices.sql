-- Devices on Tarang with a 2022-2023 handset in 202406 and no row in any earlier month.
SELECT DISTINCT ifa FROM device_months
WHERE ifa IS NOT NULL AND length(ifa) > 0 AND lower(ifa) <> 'null' AND period = '202406'
  AND substr(device.device_year_of_release, 1, 4) IN ('2022', '2023')
  AND list_bool_or(list_transform(connection, lambda c: lower(trim(c.req_carrier_name)) = 'tarang'))
  AND ifa NOT IN (SELECT ifa FROM device_months WHERE period < '202406' AND ifa IS NOT NULL)
