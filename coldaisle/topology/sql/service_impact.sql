-- uses: all_edges
WITH RECURSIVE edges AS (
    SELECT regexp_replace(COLUMNS('^(source|target)_type$'), '^(router|firewall|l3_switch|access_switch)$', 'network_device'),
           source_key, target_key
    FROM all_edges
), failed(asset_type, asset_key) AS (
    SELECT 'network_device', device_key FROM network_devices WHERE status = 'failed'
    UNION ALL SELECT 'server', server_key FROM servers WHERE status = 'failed'
    UNION ALL SELECT 'vm', vm_key FROM virtual_machines WHERE status = 'failed'
), reached AS (
    SELECT *, asset_type AS vertex_type, asset_key AS vertex_key, NULL::VARCHAR AS came_from, 0 AS hops FROM failed
    UNION
    SELECT asset_type, asset_key, target_type, target_key, source_key, hops + 1
    FROM reached JOIN edges ON source_type = vertex_type AND source_key = vertex_key
)
SELECT asset_type, asset_key, vertex_key AS service_key, min(hops) AS hops, count(DISTINCT came_from) AS applications
FROM reached
WHERE vertex_type = 'business_service'
GROUP BY 1, 2, 3
