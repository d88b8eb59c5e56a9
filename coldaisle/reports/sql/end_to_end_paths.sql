-- uses: all_pods, all_nodes, all_vlans, served_applications
WITH preferred AS (
    SELECT server_key, first(nic.switch_key ORDER BY nic.redundancy_role, nic.interface_name) AS access_switch
    FROM (SELECT server_key, unnest(nics) AS nic FROM servers)
    WHERE nic.switch_key IS NOT NULL
    GROUP BY server_key
)
SELECT pod_uid, application_key, service_key, p.site_key, core.device_key AS l3_switch, access_switch,
       s.server_key, vm_key, p.cluster_key, node_uid,
       if(p.phase = 'Running' AND s.status = 'active' AND core.status = 'active', 'healthy', 'at_risk') AS path_status
FROM all_pods p
JOIN all_nodes USING (node_uid)
JOIN virtual_machines USING (vm_key)
JOIN servers s USING (hypervisor_key)
JOIN all_vlans vlan ON vlan.site_key = p.site_key AND vlan.vlan_id = 120
JOIN network_devices router ON router.device_key = p.site_key || '-core-rtr-01'
JOIN network_devices firewall ON firewall.device_key = p.site_key || '-edge-fw-01'
JOIN network_devices core ON core.device_key = p.site_key || '-core-01'
LEFT JOIN preferred ON preferred.server_key = s.server_key
LEFT JOIN served_applications USING (pod_uid)
LEFT JOIN (SELECT application_key, unnest(service_keys) AS service_key FROM applications) USING (application_key)
