WITH clusters AS (
    SELECT cluster_key, site_key, len(nodes) AS nodes, len(namespaces) AS namespaces, len(workloads) AS workloads,
           len(c.pods) AS pods,
           len([1 FOR p IN c.pods IF p.phase = 'Running']) AS running_pods,
           len([1 FOR p IN c.pods IF p.phase = 'Pending']) AS pending_pods,
           len([1 FOR p IN c.pods IF p.phase = 'Failed']) AS failed_pods,
           len([1 FOR p IN c.pods IF p.phase <> 'Running']) AS not_running_pods,
           len([1 FOR p IN c.pods IF p.phase NOT IN ('Running', 'Succeeded')]) AS unhealthy_pods
    FROM k8s_clusters c
    WHERE site_key IS NOT NULL
)
SELECT * FROM clusters
UNION ALL
SELECT 'All', NULL, coalesce(sum(COLUMNS(* EXCLUDE (cluster_key, site_key)))::BIGINT, 0) FROM clusters
