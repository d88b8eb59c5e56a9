-- uses: site_full_stack, backbone_links
SELECT 'site' AS element_type, site_key AS element_key, name AS title, health_status AS status,
       region, servers, virtual_machines, k8s_nodes, k8s_pods, applications, dci_links
FROM sites JOIN site_full_stack USING (site_key)
UNION ALL BY NAME
SELECT 'circuit' AS element_type, link_key AS element_key, provider AS title, status,
       source_site_key, target_site_key, bandwidth_gbps, latency_ms
FROM backbone_links
