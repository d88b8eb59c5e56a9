-- uses: all_racks, racked_servers, placed_vms, all_nodes, all_pods, backbone, attached_nics
WITH switches AS (
    SELECT site_key, role FROM network_devices JOIN all_racks USING (rack_id) WHERE device_type = 'switch'
)
SELECT site_key,
       (SELECT count(*) FROM switches x WHERE x.site_key = s.site_key AND role ILIKE '%core%') AS core_switches,
       (SELECT count(*) FROM switches x WHERE x.site_key = s.site_key AND role ILIKE '%access%') AS access_switches,
       (SELECT count(*) FROM racked_servers x WHERE x.site_key = s.site_key) AS servers,
       (SELECT count(*) FROM placed_vms x WHERE x.site_key = s.site_key) AS virtual_machines,
       (SELECT count(*) FROM k8s_clusters x WHERE x.site_key = s.site_key) AS k8s_clusters,
       (SELECT count(*) FROM all_nodes x WHERE x.site_key = s.site_key) AS k8s_nodes,
       (SELECT count(*) FROM all_pods x WHERE x.site_key = s.site_key) AS k8s_pods,
       (SELECT count(*) FROM applications WHERE s.site_key IN [h.site_key FOR h IN hosting]) AS applications,
       (SELECT count(*) FROM backbone WHERE s.site_key IN (source_site_key, target_site_key)) AS dci_links,
       (SELECT count(*) FROM attached_nics x WHERE x.site_key = s.site_key AND x.status = 'up') AS active_server_links
FROM sites s
