-- uses: racked_servers, attached_nics, newest_samples, unresolved_alerts
SELECT rack_id, site_key, available,
       lower(status) = 'failed' OR lower(health_status) = 'critical' AS is_critical,
       lower(status) = 'maintenance' OR lower(health_status) IN ('warning', 'degraded') AS is_impaired,
       (SELECT count(*) FROM unresolved_alerts a WHERE a.server_key = s.server_key) AS open_alerts
FROM racked_servers s LEFT JOIN newest_samples USING (server_key)
WHERE server_key IN (SELECT server_key FROM attached_nics)
