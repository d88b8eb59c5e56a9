-- uses: racked_servers, all_vlans, attached_nics
SELECT site_key || ':' || vlan_key || ':' || server_key AS relationship_key, site_key, 'vlan' AS source_type,
       vlan_key AS source_key, 'provides_network' AS relationship_type, 'server' AS target_type,
       server_key AS target_key,
       CASE WHEN s.status IN ('active', 'maintenance') THEN s.status WHEN s.status = 'failed' THEN 'down'
            ELSE 'unknown' END AS status,
       NULL AS redundancy_group
FROM racked_servers s JOIN sites USING (site_key) JOIN all_vlans USING (site_key)
WHERE vlan_id = if(sites.environment = 'production', 110, 120)
UNION ALL
SELECT 'attachment:' || server_key || ':' || interface_name || ':' || switch_key, site_key, 'access_switch', switch_key,
       'connects_to', 'server', server_key, if(status = 'up', 'active', status), server_key || '-dual-homed'
FROM attached_nics
