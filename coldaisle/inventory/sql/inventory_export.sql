WITH manifest(table_name, row_count, first_key, last_key) AS (
    SELECT 'sites', count(*), min(site_key), max(site_key) FROM sites
    UNION ALL SELECT 'servers', count(*), min(server_key), max(server_key) FROM servers
    UNION ALL SELECT 'virtual_machines', count(*), min(vm_key), max(vm_key) FROM virtual_machines
    UNION ALL SELECT 'network_devices', count(*), min(device_key), max(device_key) FROM network_devices
    UNION ALL SELECT 'applications', count(*), min(application_key), max(application_key) FROM applications
    UNION ALL SELECT 'k8s_clusters', count(*), min(cluster_key), max(cluster_key) FROM k8s_clusters
)
SELECT * FROM manifest UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT, NULL, NULL FROM manifest
