-- uses: all_nodes
WITH doomed AS (
    SELECT server_key FROM servers WHERE status = 'retired' AND hypervisor_key IS NULL
    EXCEPT
    SELECT server_key FROM all_nodes JOIN k8s_clusters c USING (cluster_key) WHERE c.status <> 'retired'
), sizes(table_name, size, is_deleted) AS (
    SELECT unnest(['k8s_clusters', 'namespaces', 'nodes', 'workloads', 'pods', 'containers']),
           unnest([(cluster_key IS NOT NULL)::INT, len(namespaces), len(nodes), len(workloads), len(pods),
                   len(flatten([p.containers FOR p IN pods]))]),
           status = 'retired'
    FROM (SELECT 1) LEFT JOIN k8s_clusters ON true
    UNION ALL
    SELECT unnest(['servers', 'cpus', 'memory_modules', 'gpus', 'disks', 'nics']),
           unnest([(server_key IS NOT NULL)::INT, len(cpus), len(memory_modules), len(gpus), len(disks), len(nics)]),
           server_key IN (SELECT * FROM doomed)
    FROM (SELECT 1) LEFT JOIN servers ON true
    UNION ALL
    SELECT 'server_metrics', (server_key IS NOT NULL)::INT, server_key IN (SELECT * FROM doomed)
    FROM (SELECT 1) LEFT JOIN server_metrics ON true
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS rows_before,
       coalesce(sum(size) FILTER (is_deleted), 0)::BIGINT AS rows_deleted, rows_before - rows_deleted AS rows_after
FROM sizes
GROUP BY table_name
