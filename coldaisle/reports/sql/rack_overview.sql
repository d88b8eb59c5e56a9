-- uses: all_racks, placed_vms, unresolved_alerts
SELECT rack_id, site_key, room_key, row_key, rack_key, health_status, rack_units - used_rack_units AS free_units,
       100::BIGINT * used_rack_units // nullif(rack_units, 0) AS space_pct,
       100::BIGINT * current_power_watts // nullif(max_power_watts, 0) AS power_pct,
       CASE WHEN space_pct >= 90 THEN 'critical' WHEN space_pct >= 75 THEN 'warning' ELSE 'normal' END AS space_band,
       (SELECT count(*) FROM servers x WHERE x.rack_id = r.rack_id) AS server_count,
       (SELECT count(*) FROM placed_vms x WHERE x.rack_id = r.rack_id) AS vm_count,
       (SELECT count(*) FROM unresolved_alerts x WHERE x.rack_id = r.rack_id) AS open_alerts
FROM all_racks r
