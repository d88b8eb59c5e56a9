-- uses: attached_nics, all_vlans
SELECT server_key, interface_name, n.site_key, rack_key, mac_address,
       coalesce(array_to_string(ip_addresses, ', '), '') AS server_ip_addresses, switch_key, switch_interface,
       d.manufacturer AS switch_vendor, vlan_id, vrf_name, cidr, n.status AS connection_status, redundancy_role,
       (SELECT device_key FROM network_devices WHERE device_key = n.site_key || '-core-01') AS upstream_core_01,
       (SELECT device_key FROM network_devices WHERE device_key = n.site_key || '-core-02') AS upstream_core_02,
       (SELECT device_key FROM network_devices WHERE device_key = n.site_key || '-edge-fw-01') AS upstream_firewall,
       (SELECT device_key FROM network_devices WHERE device_key = n.site_key || '-core-rtr-01') AS upstream_router
FROM attached_nics n JOIN network_devices d ON d.device_key = n.switch_key LEFT JOIN all_vlans USING (vlan_key)
