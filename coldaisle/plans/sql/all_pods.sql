SELECT cluster_key, site_key, pod.*,
       try_cast(regexp_extract(pod.labels['application_index'], '^[+-]?[0-9]+$') AS BIGINT) AS label_index
FROM (SELECT cluster_key, site_key, unnest(pods) AS pod FROM k8s_clusters)
