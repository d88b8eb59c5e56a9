-- uses: all_racks
SELECT (SELECT count(*) FROM sites) AS sites,
       (SELECT count(*) FROM all_racks) AS racks,
       (SELECT count(*) FROM servers) AS servers,
       (SELECT count(*) FROM virtual_machines) AS virtual_machines,
       (SELECT count(*) FROM applications) AS applications,
       (SELECT count(*) FROM network_devices) AS network_devices,
       (SELECT count(*) FROM servers WHERE health_status = 'healthy') AS servers_healthy,
       (SELECT count(*) FROM servers WHERE health_status = 'warning') AS servers_warning,
       (SELECT count(*) FROM servers WHERE health_status = 'critical') AS servers_critical,
       (SELECT count(*) FROM virtual_machines WHERE status = 'running') AS vms_running,
       (SELECT count(*) FROM virtual_machines WHERE status <> 'running') AS vms_not_running,
       (SELECT count(*) FROM network_devices WHERE status = 'active') AS devices_active,
       (SELECT count(*) FROM network_devices WHERE status <> 'active') AS devices_not_active,
       (SELECT count(*) FROM applications WHERE status = 'active') AS apps_active,
       (SELECT count(*) FROM applications WHERE status = 'maintenance') AS apps_maintenance,
       (SELECT count(*) FROM applications WHERE status NOT IN ('active', 'maintenance')) AS apps_other,
       (SELECT round(100 * sum(used_rack_units) / nullif(sum(rack_units), 0))::BIGINT FROM all_racks) AS rack_use_pct,
       (SELECT round(100 * count(*) FILTER (health_status = 'healthy') / nullif(count(*), 0))::BIGINT FROM servers)
           AS healthy_pct,
       count(*) FILTER (status <> 'resolved') AS open_alerts,
       count(*) FILTER (status <> 'resolved' AND severity = 'critical') AS critical_alerts,
       count(*) FILTER (status <> 'resolved' AND severity = 'warning') AS warning_alerts,
       count(*) FILTER (status = 'open' AND severity = 'warning') AS new_warnings,
       count(metric_name) FILTER (status = 'open') AS new_metric_alerts,
       count(*) FILTER (entity_type = 'site' AND opened_at > TIMESTAMPTZ '2025-03-31 00:00:00+00') AS recent_site_alerts
FROM alerts
