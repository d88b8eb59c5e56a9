-- uses: vm_samples
WITH updates AS (
    SELECT vm_key, cpu_utilization_percent::VARCHAR::DECIMAL(5, 2) AS cpu_utilization_pct,
           memory_utilization_percent::VARCHAR::DECIMAL(5, 2) AS memory_utilization_pct,
           storage_utilization_percent::VARCHAR::DECIMAL(5, 2) AS storage_utilization_pct,
           uptime_percent::VARCHAR::DECIMAL(6, 3) AS uptime_pct, if(available, 'running', 'stopped') AS status,
           if(available, 'healthy', 'critical') AS health_status, observed_at AS last_seen_at, true AS updated
    FROM vm_samples JOIN virtual_machines v USING (vm_key)
    WHERE observed_at >= v.last_seen_at
    QUALIFY row_number() OVER (PARTITION BY vm_key ORDER BY observed_at DESC, msg_offset DESC) = 1
)
SELECT * FROM updates
UNION ALL
SELECT vm_key, cpu_utilization_pct, memory_utilization_pct, storage_utilization_pct, uptime_pct, status,
       health_status, last_seen_at, false
FROM virtual_machines ANTI JOIN updates USING (vm_key)
