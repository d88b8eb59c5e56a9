-- uses: all_links, attached_nics, racked_servers
WITH RECURSIVE alive AS (SELECT device_key FROM network_devices WHERE status <> 'failed'),
working AS (
    SELECT unnest([source_device_key, target_device_key]) AS here, unnest([target_device_key, source_device_key]) AS there
    FROM all_links
    WHERE status IN ('up', 'degraded') AND scope IS DISTINCT FROM 'inter_data_center'
      AND source_device_key IN (FROM alive) AND target_device_key IN (FROM alive)
), routers AS (
    SELECT site_key, device_key FROM sites JOIN alive ON device_key IN (site_key || '-core-rtr-01', site_key || '-core-rtr-02')
), connected AS (
    FROM routers UNION SELECT site_key, there FROM connected JOIN working ON here = device_key
), surviving AS (
    SELECT site_key, c.device_key AS lost, r.device_key
    FROM connected c JOIN routers r USING (site_key) WHERE r.device_key <> c.device_key
    UNION
    SELECT site_key, lost, there FROM surviving JOIN working ON here = device_key WHERE there <> lost
), cabled AS (
    SELECT server_key, site_key, switch_key AS device_key FROM attached_nics
    WHERE status IN ('up', 'degraded') AND switch_key IN (FROM alive)
), served AS (SELECT server_key, site_key FROM cabled JOIN connected USING (site_key, device_key)),
critical AS (
    SELECT server_key, device_key AS lost FROM served JOIN connected USING (site_key)
    EXCEPT
    SELECT server_key, lost FROM cabled JOIN surviving USING (site_key, device_key)
)
SELECT server_key, site_key, (SELECT count(*) FROM cabled c WHERE c.server_key = s.server_key) AS working_attachments,
       CASE WHEN server_key IN (SELECT server_key FROM critical) THEN 'single_point'
            WHEN server_key IN (SELECT server_key FROM served) THEN 'redundant' ELSE 'isolated' END AS state,
       coalesce((SELECT list(lost ORDER BY lost) FROM critical c WHERE c.server_key = s.server_key), []) AS critical_devices
FROM racked_servers s
