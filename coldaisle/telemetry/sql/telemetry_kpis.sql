-- uses: telemetry_coverage
SELECT coalesce(site_key, 'All') AS site_key, count(*) AS servers, count(*) FILTER (is_fresh) AS fresh_servers,
       coalesce(sum(COLUMNS(['collector_events', 'vm_count', 'vms_reporting']))::BIGINT, 0)
FROM telemetry_coverage c
GROUP BY ROLLUP (c.site_key)
