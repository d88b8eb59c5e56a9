-- uses: backbone
SELECT link_key, source_site_key, source_site_name, source_device_key,
       target_site_key, target_site_name, target_device_key, provider,
       (bandwidth_bps + 500000000) // 1000000000 AS bandwidth_gbps, utilization_pct, latency_ms, status
FROM backbone
