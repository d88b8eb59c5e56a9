-- uses: all_links
WITH uplinks AS (
    SELECT site_key, device_key AS switch_key, site_key || unnest(['-core-01', '-core-02']) AS core_key,
           device_key || unnest(['-uplink-a', '-uplink-b']) AS link_key
    FROM sites
    JOIN network_devices
        ON starts_with(device_key, site_key || '-') AND contains(device_key[length(site_key) + 2:], '-access-')
    WHERE site_key || '-core-01' IN (SELECT device_key FROM network_devices)
      AND site_key || '-core-02' IN (SELECT device_key FROM network_devices)
)
SELECT *, EXISTS (
    SELECT 1 FROM all_links
    WHERE source_device_key = switch_key AND target_device_key = core_key
       OR source_device_key = core_key AND target_device_key = switch_key
) AS is_built
FROM uplinks
