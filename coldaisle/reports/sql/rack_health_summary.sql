-- uses: all_racks, placed_vms, all_nodes, all_pods
WITH racked_nodes AS (
    SELECT node_uid, coalesce(s.rack_id, v.rack_id) AS rack_id
    FROM all_nodes n LEFT JOIN servers s USING (server_key) LEFT JOIN placed_vms v USING (vm_key)
), counted AS (
    SELECT r.rack_id, site_key, rack_key, count(server_key) AS servers,
           count(*) FILTER (s.status = 'active' AND s.health_status = 'healthy') AS up_servers,
           count(*) FILTER (s.status = 'maintenance' OR s.health_status IN ('warning', 'degraded')) AS warning_servers,
           count(*) FILTER (s.status = 'failed' OR s.health_status = 'critical') AS down_servers
    FROM all_racks r LEFT JOIN servers s USING (rack_id)
    GROUP BY ALL
)
SELECT rack_id, site_key, rack_key,
       (SELECT count(*) FROM network_devices d
        WHERE d.rack_id = r.rack_id AND device_type = 'switch' AND role ILIKE '%access%') AS access_switches,
       servers, up_servers, warning_servers, down_servers,
       ((10000 * up_servers // nullif(servers, 0)) * 0.01)::DECIMAL(4, 1) AS healthy_pct,
       (SELECT count(*) FROM placed_vms x WHERE x.rack_id = r.rack_id) AS vms,
       (SELECT count(*) FROM racked_nodes x WHERE x.rack_id = r.rack_id) AS k8s_nodes,
       (SELECT count(*) FROM racked_nodes x JOIN all_pods USING (node_uid) WHERE x.rack_id = r.rack_id) AS pods
FROM counted r
