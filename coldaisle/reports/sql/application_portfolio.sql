-- uses: hosted_applications
SELECT application_key, name, criticality, status, max(len(components)) AS component_count,
       string_agg(DISTINCT site_name, ', ' ORDER BY site_name) AS site_names,
       row_number() OVER (ORDER BY max(criticality_rank), name, application_key) AS list_position
FROM hosted_applications
GROUP BY application_key, name, criticality, status
