-- uses: all_racks, all_links
SELECT device_key, site_key, rack_key, device_type, d.status,
       management_address || CASE WHEN management_address LIKE '%/%' THEN ''
                                  WHEN management_address LIKE '%:%' THEN '/128' ELSE '/32' END AS management_cidr,
       coalesce(attributes ->> 'ha_role', 'standalone') AS ha_role,
       coalesce(attributes ->> 'monitoring_status', 'unknown') AS monitoring_status,
       coalesce(attributes ->> 'firmware_compliance', 'unknown') AS firmware_compliance,
       coalesce(attributes ->> 'config_backup', 'unknown') AS config_backup,
       coalesce(try_cast(attributes ->> 'cpu_utilization_pct' AS DOUBLE), 0) AS cpu_utilization_pct,
       coalesce(try_cast(attributes ->> 'memory_utilization_pct' AS DOUBLE), 0) AS memory_utilization_pct,
       coalesce(try_cast(attributes ->> 'temperature_c' AS DOUBLE), 0) AS temperature_c,
       coalesce(try_cast(attributes ->> 'open_alerts' AS INT), 0) AS open_alerts,
       len(interfaces) AS interface_count,
       (SELECT count(*) FROM all_links WHERE d.device_key IN (source_device_key, target_device_key)) AS link_count
FROM network_devices d LEFT JOIN all_racks USING (rack_id)
