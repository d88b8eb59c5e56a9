-- uses: attached_nics, all_ports
SELECT server_key, n.interface_name, site_key, server_health, switch_key, switch_interface,
       (coalesce(p.speed_bps, 0) + 500000000) // 1000000000 AS speed_gbps,
       coalesce(p.attributes ->> 'operational_status', p.administrative_status, n.status) AS port_status,
       coalesce(try_cast(p.attributes ->> 'rx_utilization_pct' AS DECIMAL(18, 1)), 0) AS rx_pct,
       coalesce(try_cast(p.attributes ->> 'tx_utilization_pct' AS DECIMAL(18, 1)), 0) AS tx_pct,
       coalesce(try_cast(p.attributes ->> 'errors' AS BIGINT), 0) AS port_errors
FROM attached_nics n LEFT JOIN all_ports p ON p.device_key = n.switch_key AND p.interface_name = n.switch_interface
WHERE switch_key IN (SELECT device_key FROM network_devices)
