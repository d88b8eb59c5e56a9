-- uses: racked_servers
SELECT v.*, s.server_key, s.hostname AS physical_host, s.hypervisor_type,
       s.rack_id, s.rack_key, s.rack_name, s.site_key, s.site_name
FROM virtual_machines v JOIN racked_servers s USING (hypervisor_key)
