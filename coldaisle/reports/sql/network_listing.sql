-- uses: network_device_overview, all_racks
SELECT device_key, site_name, r.name AS rack_name, hostname, d.device_type, role, manufacturer, management_cidr,
       d.status, row_number() OVER (ORDER BY site_name, hostname, device_key) AS list_position
FROM network_devices d JOIN all_racks r USING (rack_id) JOIN network_device_overview USING (device_key)
