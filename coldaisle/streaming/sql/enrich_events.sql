-- uses: all_edges, all_pods, all_racks, first_events
WITH RECURSIVE edges AS (
    SELECT regexp_replace(COLUMNS('^(source|target)_type$'), '^(router|firewall|l3_switch|access_switch)$', 'network_device'),
           source_key, target_key
    FROM all_edges
    UNION ALL SELECT 'cluster', 'pod', cluster_key, pod_uid FROM all_pods
), candidates(precedence, asset_type, asset_id, host_key, rack_id, own_site) AS (
    SELECT 1, 'server', server_key, server_key, rack_id, NULL::VARCHAR FROM servers
    UNION ALL SELECT 2, 'vm', vm_key, server_key, rack_id, NULL FROM virtual_machines LEFT JOIN servers USING (hypervisor_key)
    UNION ALL SELECT 3, 'network_device', device_key, NULL, rack_id, NULL FROM network_devices
    UNION ALL SELECT 4, 'cluster', cluster_key, NULL, NULL, site_key FROM k8s_clusters
    UNION ALL SELECT 5, 'application', application_key, NULL, NULL, home_site_key FROM applications
), assets AS (
    SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY precedence) = 1
), reached AS (
    SELECT asset_id, asset_type AS vertex_type, asset_id AS vertex_key FROM assets
    UNION
    SELECT asset_id, target_type, target_key FROM reached JOIN edges ON source_type = vertex_type AND source_key = vertex_key
), dependents AS (
    SELECT asset_id,
           list(vertex_key ORDER BY vertex_key) FILTER (vertex_type = 'application') AS application_keys,
           list(vertex_key ORDER BY vertex_key) FILTER (vertex_type = 'business_service') AS service_keys
    FROM reached GROUP BY asset_id
)
SELECT message_id, topic, observed_at, asset_id, coalesce(asset_type, 'unknown') AS asset_type, host_key, rack_id,
       coalesce(r.site_key, own_site, site_id) AS site_key,
       coalesce(application_keys, []) AS application_keys, coalesce(service_keys, []) AS service_keys
FROM first_events LEFT JOIN assets USING (asset_id) LEFT JOIN all_racks r USING (rack_id) LEFT JOIN dependents USING (asset_id)
