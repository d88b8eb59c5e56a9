-- uses: racked_servers, newest_samples
SELECT server_key, site_key, observed_at, event_id, storage_free_bytes, cpu_utilization_percent,
       memory_utilization_percent, disk_read_iops, disk_write_iops, disk_latency_ms, bandwidth_utilization_percent,
       network_latency_ms, packet_loss_percent, temperature_celsius, humidity_percent, airflow_cfm, pue,
       power_consumption_watts, uptime_percent, error_rate_per_minute
FROM racked_servers JOIN newest_samples USING (server_key)
