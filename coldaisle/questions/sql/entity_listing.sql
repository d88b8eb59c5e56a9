-- uses: placed_vms, unresolved_alerts
SELECT row_number() OVER (ORDER BY health_status <> 'critical', health_status <> 'warning', name, vm_key)
           AS list_position,
       site_key, site_name, rack_key, rack_name, server_key, physical_host, vm_key, name, hostname, health_status,
       status, monitoring_status, vcpu_count, memory_bytes, provisioned_storage_bytes, cpu_utilization_pct,
       memory_utilization_pct, storage_utilization_pct, uptime_pct, backup_status,
       (SELECT count(*) FROM unresolved_alerts WHERE entity_type = 'vm' AND entity_key = vm_key) AS open_alerts,
       owner_key, owner_name, last_seen_at
FROM placed_vms LEFT JOIN owner_directory USING (owner_key)
