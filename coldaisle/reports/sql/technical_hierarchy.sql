-- uses: all_racks
SELECT site_key, sites.health_status AS site_health, room_key, row_key, rack_key, r.rack_id,
       r.health_status AS rack_health, server_key, s.health_status AS server_health, s.hypervisor_key,
       vm_key, v.health_status AS vm_health
FROM sites
LEFT JOIN all_racks r USING (site_key)
LEFT JOIN servers s USING (rack_id)
LEFT JOIN virtual_machines v USING (hypervisor_key)
