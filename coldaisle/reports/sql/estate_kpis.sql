-- uses: site_overview, all_pods, hosted_applications
SELECT count(*) AS site_count,
       coalesce(sum(COLUMNS(['rack_count', 'server_count', 'vm_count', 'open_alerts', 'unmonitored_assets']))::BIGINT, 0),
       (SELECT count(*) FROM all_pods) AS pod_count,
       (SELECT count(DISTINCT application_key) FROM hosted_applications) AS application_count
FROM site_overview
