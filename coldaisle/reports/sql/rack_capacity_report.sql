-- uses: all_racks, rack_overview
SELECT r.site_key, r.room_key, r.row_key, r.rack_key, site_name, name AS rack_name, r.health_status, free_units, space_pct,
       round(current_power_watts * 0.001, 1) AS power_kw, power_pct, temperature_c, humidity_pct,
       server_count, vm_count, open_alerts,
       row_number() OVER (
           ORDER BY r.health_status <> 'critical', r.health_status <> 'warning', site_name, name,
                    r.site_key, r.room_key, r.row_key, r.rack_key) AS list_position
FROM all_racks r JOIN rack_overview USING (rack_id) LEFT JOIN rack_details USING (rack_id)
