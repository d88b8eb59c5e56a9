-- uses: placed_vms, readable_sizes
SELECT vm_key, name, site_key, rack_key, server_key, hypervisor_type, status, health_status, vcpu_count,
       (SELECT label FROM readable_sizes WHERE bytes = memory_bytes) AS memory_size,
       (SELECT label FROM readable_sizes WHERE bytes = provisioned_storage_bytes) AS storage_size,
       cpu_utilization_pct, backup_status, coalesce(array_to_string(ip_addresses, ', '), '') AS addresses,
       (SELECT count(*) FROM alerts a WHERE entity_type = 'vm' AND entity_key = vm_key AND a.status <> 'resolved')
           AS open_alerts
FROM placed_vms
