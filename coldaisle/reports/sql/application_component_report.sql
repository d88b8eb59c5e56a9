-- uses: hosted_applications
SELECT application_key, site_key, site_name, is_primary, component_key, component_type, runtime,
       c.status AS component_status, service_key, criticality_rank
FROM hosted_applications
LEFT JOIN (SELECT application_key, unnest(components, max_depth := 2) FROM applications) c USING (application_key)
LEFT JOIN (SELECT application_key, unnest(service_keys) AS service_key FROM applications) USING (application_key)
