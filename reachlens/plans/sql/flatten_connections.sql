-- One row per connection element of every snapshot row.
SELECT ifa, period, c.req_carrier_name, c.mm_carrier_name, c.req_con_type_desc, c.mm_con_type_desc, c.brq_count
FROM (SELECT ifa, period, unnest(connection) AS c FROM device_months)
