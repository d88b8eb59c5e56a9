SELECT *, (
    SELECT count(*) = if(site_key = next_site_key, 2, 4) FROM network_devices
    WHERE device_key IN (
        site_key || '-core-01', site_key || '-core-02', next_site_key || '-core-01', next_site_key || '-core-02')
) AS can_link
FROM (
    SELECT site_key, row_number() OVER ring AS ring_position,
           coalesce(lead(site_key) OVER ring, first(site_key) OVER ring) AS next_site_key
    FROM sites
    WINDOW ring AS (ORDER BY site_key)
)
