-- uses: all_pods
WITH workloads AS (
    SELECT cluster_key, unnest(workloads, max_depth := 2) FROM k8s_clusters
), matches AS (
    SELECT pod_uid, phase, w.workload_uid
    FROM all_pods JOIN workloads w USING (cluster_key, namespace)
    WHERE label_index = try_cast(regexp_extract(w.labels['application_index'], '^[+-]?[0-9]+$') AS BIGINT)
), assigned AS (
    SELECT coalesce((SELECT min(workload_uid) FROM matches m WHERE m.pod_uid = p.pod_uid), workload_uid) AS workload_uid
    FROM all_pods p
)
SELECT cluster_key, workload_uid, namespace, desired_replicas, count(pod_uid) AS matching_pods,
       count(*) FILTER (phase = 'Running') AS available_replicas,
       (SELECT count(*) FROM assigned a WHERE a.workload_uid = w.workload_uid) AS assigned_pods,
       desired_replicas - least(desired_replicas, available_replicas) AS missing_replicas
FROM workloads w LEFT JOIN matches USING (workload_uid)
GROUP BY cluster_key, workload_uid, namespace, desired_replicas
