-- uses: server_samples
SELECT server_key, observed_at, metric_name, value
FROM server_samples
UNPIVOT (value FOR metric_name IN (
    cpu_utilization_percent, memory_utilization_percent, disk_utilization_percent,
    network_latency_ms, packet_loss_percent))
