-- uses: racked_servers, server_capacity, newest_samples, unresolved_alerts
SELECT server_key, s.hostname, site_key, rack_key, status, health_status,
       physical_cores, ram_bytes, local_storage_bytes, gpu_count, observed_at,
       cpu_utilization_percent, memory_utilization_percent, disk_utilization_percent, temperature_celsius,
       power_consumption_watts, uptime_percent, available,
       (SELECT count(*) FROM virtual_machines v WHERE v.hypervisor_key = s.hypervisor_key) AS vm_count,
       (SELECT count(*) FROM unresolved_alerts a WHERE a.server_key = s.server_key) AS open_alerts
FROM racked_servers s JOIN server_capacity USING (server_key) LEFT JOIN newest_samples USING (server_key)
