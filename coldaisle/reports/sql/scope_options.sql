-- uses: all_racks, racked_servers, placed_vms, hosted_applications
SELECT 'site' AS scope_level, site_key AS option_key, name AS option_label FROM sites
UNION SELECT 'rack', rack_key, name FROM all_racks WHERE site_key = 'hub-0'
UNION SELECT 'server', server_key, hostname FROM racked_servers WHERE site_key = 'hub-0'
UNION SELECT 'vm', vm_key, name FROM placed_vms WHERE site_key = 'hub-0'
UNION SELECT 'cluster', cluster_key, name FROM k8s_clusters WHERE site_key = 'hub-0'
UNION SELECT 'namespace', unnest(namespaces), unnest(namespaces) FROM k8s_clusters WHERE site_key = 'hub-0'
UNION SELECT 'application', application_key, name FROM hosted_applications WHERE site_key = 'hub-0'
