-- uses: all_links
WITH RECURSIVE working AS (
    SELECT unnest([source_device_key, target_device_key]) AS here, unnest([target_device_key, source_device_key]) AS there
    FROM all_links l
    JOIN network_devices s ON s.device_key = source_device_key
    JOIN network_devices t ON t.device_key = target_device_key
    WHERE l.status IN ('up', 'degraded') AND s.status <> 'failed' AND t.status <> 'failed'
), reached AS (
    SELECT device_key AS origin, device_key FROM network_devices
    UNION
    SELECT origin, there FROM reached JOIN working ON here = device_key WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY island_key) AS island_size
FROM (SELECT device_key, min(origin) AS island_key FROM reached GROUP BY device_key)
