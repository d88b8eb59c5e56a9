-- uses: vm_samples, placed_vms
SELECT vm_key, server_key, site_key, observed_at, cpu_utilization_percent, memory_utilization_percent,
       storage_utilization_percent, uptime_percent, source
FROM vm_samples JOIN placed_vms USING (vm_key)
WHERE observed_at BETWEEN TIMESTAMPTZ '2025-03-31 18:00:00+00' AND TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY vm_key ORDER BY observed_at DESC, msg_offset DESC) = 1
