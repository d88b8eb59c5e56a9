-- Each alert on a placed entity, with the site, rack and server that the entity is or lies beneath.
-- uses: all_racks, racked_servers, placed_vms
SELECT a.*, s.site_key, NULL AS rack_id, NULL AS server_key
FROM alerts a JOIN sites s ON a.entity_type = 'site' AND a.entity_key = s.site_key
UNION ALL
SELECT a.*, r.site_key, r.rack_id, NULL
FROM alerts a JOIN all_racks r ON a.entity_type = 'rack' AND a.entity_key = r.rack_id
UNION ALL
SELECT a.*, s.site_key, s.rack_id, s.server_key
FROM alerts a JOIN racked_servers s ON a.entity_type = 'server' AND a.entity_key = s.server_key
UNION ALL
SELECT a.*, v.site_key, v.rack_id, v.server_key
FROM alerts a JOIN placed_vms v ON a.entity_type = 'vm' AND a.entity_key = v.vm_key
