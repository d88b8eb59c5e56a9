-- uses: all_racks, all_nodes, all_pods
SELECT 'sites' AS entity_type, count(*) AS entity_count FROM sites
UNION ALL SELECT 'racks', count(*) FROM all_racks
UNION ALL SELECT 'servers', count(*) FROM servers
UNION ALL SELECT 'network_devices', count(*) FROM network_devices
UNION ALL SELECT 'virtual_machines', count(*) FROM virtual_machines
UNION ALL SELECT 'k8s_clusters', count(*) FROM k8s_clusters
UNION ALL SELECT 'k8s_nodes', count(*) FROM all_nodes
UNION ALL SELECT 'k8s_namespaces', count(*) FROM (SELECT unnest(namespaces) FROM k8s_clusters)
UNION ALL SELECT 'k8s_workloads', count(*) FROM (SELECT unnest(workloads) FROM k8s_clusters)
UNION ALL SELECT 'k8s_pods', count(*) FROM all_pods
UNION ALL SELECT 'k8s_containers', count(*) FROM (SELECT unnest(containers) FROM all_pods)
UNION ALL SELECT 'applications', count(*) FROM applications
UNION ALL SELECT 'business_services', count(*) FROM (SELECT DISTINCT unnest(service_keys) FROM applications)
UNION ALL SELECT 'open_alerts', count(*) FROM alerts WHERE status <> 'resolved'
