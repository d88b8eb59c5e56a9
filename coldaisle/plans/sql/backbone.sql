-- uses: all_links, all_racks
SELECT l.*, a.site_key AS source_site_key, a.site_name AS source_site_name,
       b.site_key AS target_site_key, b.site_name AS target_site_name
FROM all_links l
JOIN network_devices s ON s.device_key = l.source_device_key JOIN all_racks a ON a.rack_id = s.rack_id
JOIN network_devices t ON t.device_key = l.target_device_key JOIN all_racks b ON b.rack_id = t.rack_id
WHERE l.scope = 'inter_data_center'
