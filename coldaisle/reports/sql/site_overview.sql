-- uses: racked_servers, placed_vms, unresolved_alerts
SELECT site_key, name, health_status, latitude, longitude, len(racks) AS rack_count,
       (SELECT count(*) FROM racked_servers x WHERE x.site_key = s.site_key) AS server_count,
       (SELECT count(*) FROM placed_vms x WHERE x.site_key = s.site_key) AS vm_count,
       (SELECT count(*) FROM unresolved_alerts x WHERE x.site_key = s.site_key) AS open_alerts,
       (SELECT count(*) FROM unresolved_alerts x WHERE x.site_key = s.site_key AND severity = 'critical')
           AS critical_alerts,
       (SELECT count(*) FROM racked_servers x WHERE x.site_key = s.site_key AND monitoring_status = 'unmonitored')
       + (SELECT count(*) FROM placed_vms x WHERE x.site_key = s.site_key AND monitoring_status = 'unmonitored')
           AS unmonitored_assets,
       (((facility_power_used_kw * 100)::BIGINT * 10000 // nullif(facility_power_capacity_kw * 100, 0)::BIGINT)
           * 0.01)::DECIMAL(18, 1) AS power_load_pct,
       row_number() OVER (ORDER BY health_status <> 'critical', health_status <> 'warning', name, site_key)
           AS list_position
FROM sites s
