-- uses: all_racks, racked_servers, placed_vms, newest_samples
SELECT site_key, racks, servers, vms, space_pct, power_pct, server_cpu_mean, server_memory_mean, vm_cpu_mean,
       unmonitored_servers, running_vms, backup_risk_vms
FROM (SELECT site_key, false AS is_total FROM sites UNION ALL SELECT 'All', true) scope,
LATERAL (
    SELECT count(*) AS racks, (100 * sum(used_rack_units) // nullif(sum(rack_units), 0))::BIGINT AS space_pct,
           (100 * sum(current_power_watts) // nullif(sum(max_power_watts), 0))::BIGINT AS power_pct
    FROM all_racks r WHERE is_total OR r.site_key = scope.site_key
), LATERAL (
    SELECT count(*) AS servers, avg(cpu_utilization_percent) AS server_cpu_mean,
           avg(memory_utilization_percent) AS server_memory_mean,
           count(*) FILTER (monitoring_status = 'unmonitored') AS unmonitored_servers
    FROM racked_servers s LEFT JOIN newest_samples USING (server_key) WHERE is_total OR s.site_key = scope.site_key
), LATERAL (
    SELECT count(*) AS vms, avg(cpu_utilization_pct) AS vm_cpu_mean,
           count(*) FILTER (status = 'running') AS running_vms,
           count(*) FILTER (backup_status <> 'protected') AS backup_risk_vms
    FROM placed_vms v WHERE is_total OR v.site_key = scope.site_key
)
