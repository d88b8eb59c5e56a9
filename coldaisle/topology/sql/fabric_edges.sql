-- uses: all_vlans
WITH firewalls AS (
    SELECT site_key, device_key AS firewall FROM sites JOIN network_devices ON device_key = site_key || '-edge-fw-01'
), cores AS (
    SELECT site_key, device_key AS core, d.status
    FROM sites JOIN network_devices d ON device_key IN (site_key || '-core-01', site_key || '-core-02')
)
SELECT site_key || ':router:firewall' AS relationship_key, site_key, 'router' AS source_type, device_key AS source_key,
       'routes_to' AS relationship_type, 'firewall' AS target_type, firewall AS target_key, 'active' AS status
FROM firewalls JOIN network_devices ON device_key = site_key || '-core-rtr-01'
UNION ALL
SELECT site_key || ':firewall:' || core, site_key, 'firewall', firewall, 'protects', 'l3_switch', core, status
FROM firewalls JOIN cores USING (site_key)
UNION ALL
SELECT site_key || ':' || core || ':' || vlan_key, site_key, 'l3_switch', core, 'carries', 'vlan', vlan_key, v.status
FROM cores JOIN all_vlans v USING (site_key)
