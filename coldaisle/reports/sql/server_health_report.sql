-- uses: server_overview, racked_servers, readable_sizes, status_captions
SELECT server_key, s.hostname, site_name, rack_name, manufacturer, model, physical_cores,
       (SELECT caption FROM status_captions WHERE raw_status = s.health_status) AS health,
       (SELECT caption FROM status_captions WHERE raw_status = monitoring_status) AS monitoring,
       (SELECT label FROM readable_sizes WHERE bytes = ram_bytes) AS ram_size,
       (SELECT label FROM readable_sizes WHERE bytes = local_storage_bytes) AS storage_size,
       round(cpu_utilization_percent, 1) AS cpu_pct, round(memory_utilization_percent, 1) AS memory_pct,
       round(disk_utilization_percent, 1) AS disk_pct, round(temperature_celsius, 1) AS temperature_c,
       round(power_consumption_watts) AS power_watts, vm_count, open_alerts, operating_system, business_service,
       owner_key,
       row_number() OVER (ORDER BY s.health_status <> 'critical', s.health_status <> 'warning', s.hostname, server_key)
           AS list_position
FROM racked_servers s JOIN server_overview USING (server_key)
