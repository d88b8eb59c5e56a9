-- uses: all_racks, all_nodes, all_pods
SELECT 'server:' || server_key || ':vm:' || vm_key AS relationship_key, site_key, 'server' AS source_type,
       server_key AS source_key, 'hosts' AS relationship_type, 'vm' AS target_type, vm_key AS target_key,
       CASE WHEN v.status = 'running' THEN 'active' WHEN v.status = 'failed' THEN 'down'
            WHEN v.status IN ('stopped', 'suspended') THEN 'degraded' ELSE 'unknown' END AS status
FROM virtual_machines v JOIN servers USING (hypervisor_key) LEFT JOIN all_racks USING (rack_id)
UNION ALL
SELECT 'host:' || coalesce(server_key, vm_key) || ':node:' || node_uid, site_key, if(vm_key IS NULL, 'server', 'vm'),
       coalesce(server_key, vm_key), 'hosts_node', 'k8s_node', node_uid, if(status = 'ready', 'active', 'degraded')
FROM all_nodes
WHERE coalesce(server_key, vm_key) IS NOT NULL
UNION ALL
SELECT 'node:' || node_uid || ':pod:' || pod_uid, site_key, 'k8s_node', node_uid, 'runs', 'pod', pod_uid,
       if(phase = 'Running', 'active', 'degraded')
FROM all_pods
WHERE node_uid IN (SELECT node_uid FROM all_nodes)
