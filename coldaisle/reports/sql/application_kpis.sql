-- uses: hosted_applications
SELECT coalesce(site_key, 'All') AS site_key, count(DISTINCT application_key) AS applications,
       count(DISTINCT (application_key, component_key)) FILTER (component_key IS NOT NULL) AS components,
       count(DISTINCT application_key) FILTER (criticality = 'critical') AS critical_applications,
       count(DISTINCT application_key) FILTER (h.status <> 'active') AS inactive_applications,
       count(DISTINCT site_key) AS hosting_sites,
       (SELECT count(DISTINCT key) FROM (SELECT unnest(service_keys) AS key FROM applications)) AS business_services
FROM hosted_applications h
LEFT JOIN (SELECT application_key, unnest(components, max_depth := 2) FROM applications) USING (application_key)
GROUP BY ROLLUP (h.site_key)
