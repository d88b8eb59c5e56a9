SELECT cluster_key, site_key, unnest(nodes, max_depth := 2) FROM k8s_clusters
