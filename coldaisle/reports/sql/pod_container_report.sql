-- uses: all_pods, all_nodes
SELECT p.site_key, p.cluster_key, p.namespace, pod_uid, p.name AS pod_name, phase,
       CASE phase WHEN 'Failed' THEN 1 WHEN 'Pending' THEN 2 ELSE 3 END AS phase_rank,
       n.name AS node_name, w.name AS workload_name, w.workload_type,
       c.name AS container_name, c.image, c.status AS container_status
FROM all_pods p
LEFT JOIN all_nodes n USING (node_uid)
LEFT JOIN (SELECT unnest(workloads, max_depth := 2) FROM k8s_clusters) w USING (workload_uid)
LEFT JOIN (SELECT pod_uid, unnest(containers, max_depth := 2) FROM all_pods) c USING (pod_uid)
WHERE p.site_key IS NOT NULL
