-- uses: vm_overview, placed_vms, status_captions
SELECT vm_key, v.name, hostname, site_name, rack_name, physical_host, v.hypervisor_type, v.vcpu_count,
       (SELECT caption FROM status_captions WHERE raw_status = v.health_status) AS health,
       (SELECT caption FROM status_captions WHERE raw_status = v.backup_status) AS backup,
       memory_size, storage_size, v.cpu_utilization_pct, memory_utilization_pct, storage_utilization_pct, uptime_pct,
       addresses, open_alerts, owner_key,
       row_number() OVER (ORDER BY v.health_status <> 'critical', v.health_status <> 'warning', v.name, vm_key)
           AS list_position
FROM placed_vms v JOIN vm_overview USING (vm_key)
