-- uses: all_links
WITH members AS (
    SELECT site_key, region FROM sites
    WHERE site_key || '-core-rtr-01' IN (SELECT device_key FROM network_devices)
      AND site_key || '-core-rtr-02' IN (SELECT device_key FROM network_devices)
), paths AS (
    SELECT a.site_key || ':' || b.site_key || unnest([':dci-a', ':dci-b']) AS link_key, a.region,
           a.site_key AS source_site_key, b.site_key AS target_site_key,
           a.site_key || unnest(['-core-rtr-01', '-core-rtr-02']) AS source_device_key,
           b.site_key || unnest(['-core-rtr-01', '-core-rtr-02']) AS target_device_key
    FROM members a JOIN members b ON a.region = b.region AND a.site_key < b.site_key
)
SELECT *, EXISTS (
    SELECT 1 FROM all_links l
    WHERE scope = 'inter_data_center'
      AND (l.source_device_key = p.source_device_key AND l.target_device_key = p.target_device_key
           OR l.source_device_key = p.target_device_key AND l.target_device_key = p.source_device_key)
) AS is_built
FROM paths p
