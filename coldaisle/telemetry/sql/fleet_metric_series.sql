-- uses: server_samples, racked_servers
SELECT observed_at, count(*) AS servers, sum(storage_free_bytes)::DECIMAL(38, 0) AS storage_free_bytes,
       sum(power_consumption_watts) AS power_consumption_watts, sum(error_rate_per_minute) AS error_rate_per_minute,
       avg(cpu_utilization_percent) AS cpu_utilization_percent,
       avg(memory_utilization_percent) AS memory_utilization_percent,
       avg(disk_read_iops) AS disk_read_iops, avg(disk_write_iops) AS disk_write_iops,
       avg(disk_latency_ms) AS disk_latency_ms, avg(network_latency_ms) AS network_latency_ms,
       avg(bandwidth_utilization_percent) AS bandwidth_utilization_percent,
       avg(packet_loss_percent) AS packet_loss_percent, avg(temperature_celsius) AS temperature_celsius,
       avg(humidity_percent) AS humidity_percent, avg(airflow_cfm) AS airflow_cfm, avg(pue) AS pue,
       avg(uptime_percent) AS uptime_percent
FROM server_samples SEMI JOIN racked_servers USING (server_key)
GROUP BY observed_at
