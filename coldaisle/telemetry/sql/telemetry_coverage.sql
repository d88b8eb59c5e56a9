-- uses: racked_servers, placed_vms, first_events, latest_vm_metrics
SELECT server_key, site_key, count(message_id) AS collector_events, max(received_at) AS last_received_at,
       coalesce(max(received_at) >= TIMESTAMPTZ '2025-03-31 23:40:00+00', false) AS is_fresh,
       (SELECT count(*) FROM placed_vms v WHERE v.server_key = s.server_key) AS vm_count,
       (SELECT count(*) FROM latest_vm_metrics v WHERE v.server_key = s.server_key) AS vms_reporting
FROM racked_servers s
LEFT JOIN first_events ON asset_id = server_key AND topic = 'server.metrics' AND source_system LIKE '%-node-exporter'
    AND received_at BETWEEN TIMESTAMPTZ '2025-03-31 18:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
GROUP BY server_key, site_key
